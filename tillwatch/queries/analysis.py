"""Exploratory queries for fraud rates and per-class distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import features, fraud_rates, histograms
from tillwatch.operators.histograms import ClassBins
from tillwatch.operators.velocity import add_velocity
from tillwatch.queries.warehouse import Warehouse


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return class counts and shares, the fraud percentage and the imbalance ratio."""
    return fraud_rates.class_distribution(Warehouse(spark, sf_dir).purchases("class"))


def country_fraud_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchase count, fraud count and fraud rate per country."""
    return fraud_rates.with_country_count(_load_country_stats(spark, sf_dir))


def top_countries_by_fraud_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 countries by fraud count."""
    return fraud_rates.top_by_count(_load_country_stats(spark, sf_dir))


def top_countries_by_fraud_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 countries by fraud rate among those with at least 100 purchases."""
    return fraud_rates.top_by_rate(_load_country_stats(spark, sf_dir))


def fraud_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraud rate for each value of source, browser and sex."""
    purchases = Warehouse(spark, sf_dir).purchases(
        "class", *features.PURCHASE_CATEGORIES
    )
    return fraud_rates.by_category(purchases)


def top_category_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eight most frequent values for each of source, browser and sex."""
    return fraud_rates.commonest_categories(fraud_rate_by_category(spark, sf_dir))


def fraud_rate_by_hour_and_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraud rate by hour of day and by day of week."""
    return fraud_rates.by_hour_and_weekday(
        Warehouse(spark, sf_dir).purchases("purchase_time", "class")
    )


def fraud_rate_by_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraud rate for each of the ten lowest 24-hour velocities."""
    return fraud_rates.by_velocity(_load_velocities(spark, sf_dir))


def shared_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fraud rates for devices shared by multiple accounts (potential fraud rings)."""
    purchases = Warehouse(spark, sf_dir).purchases("device_id", "user_id", "class")
    return fraud_rates.shared_devices(purchases)


def value_and_age_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 40-bin histograms of purchase value and age per class."""
    warehouse = Warehouse(spark, sf_dir)
    columns = ["purchase_value", "age"]
    bins = ClassBins.fit(
        warehouse.table("shop_transactions"), columns, histograms.VALUE_BINS
    )
    return bins.count(warehouse.purchases("class", *columns)).drop("density")


def signup_delay_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 50-bin density histogram of hours from signup to purchase per class."""
    transactions = features.add_signup_delay(
        Warehouse(spark, sf_dir).table("shop_transactions")
    )
    delays = transactions.select(
        "txn_id", "class", features.hours_since_signup().alias("hours")
    )
    bins = ClassBins.fit(delays, ["hours"], histograms.SIGNUP_DELAY_BINS)
    return bins.count(delays.distinct()).drop("column_name")


def velocity_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 20-bin histogram of 24-hour velocity per class."""
    return histograms.velocity_histogram(_load_velocities(spark, sf_dir)).drop(
        "column_name", "density"
    )


def _load_country_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fraud_rates.by_country(Warehouse(spark, sf_dir).located_purchases("class"))


def _load_velocities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return add_velocity(
        Warehouse(spark, sf_dir).purchases("user_id", "purchase_time", "class")
    )
