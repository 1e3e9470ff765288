"""Fraud counts and rates: overall and by country, category, time and velocity.

All functions expect one row per purchase. Unlabelled purchases count towards totals, not rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from tillwatch.functions.text import strip
from tillwatch.operators.features import PURCHASE_CATEGORIES, add_hour_and_weekday
from tillwatch.operators.ranking import top_ranked

TOP_COUNTRIES = 15
MIN_TRANSACTIONS = 100
MEASURES = ("total_transactions", "fraud_count", "fraud_rate")


def class_distribution(purchases_df: DataFrame) -> DataFrame:
    """Return per-class counts and shares, with the overall imbalance ratio and fraud percentage."""
    label = col("class")
    row_count = col("row_count")
    window = Window.partitionBy()
    labelled_count = when(label.isNotNull(), row_count)
    fraud_count = F.sum(when(label == 1, row_count).otherwise(0)).over(window)
    imbalance_ratio = F.max(labelled_count).over(window) / F.min(labelled_count).over(
        window
    )
    counts_df = purchases_df.groupBy("class").agg(count("*").alias("row_count"))
    return counts_df.select(
        "class",
        "row_count",
        F.round(100 * row_count / F.sum(labelled_count).over(window), 1).alias(
            "share_pct"
        ),
        F.round(imbalance_ratio, 2).alias("imbalance_ratio"),
        F.round(100 * fraud_count / F.sum(row_count).over(window), 3).alias(
            "fraud_pct"
        ),
    ).filter(label.isNotNull())


def fraud_rates(purchases_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return purchase count, fraud count and fraud rate (null if no labelled rows) per group."""
    return purchases_df.groupBy(*keys).agg(*_fraud_aggregates())


def by_country(geolocated_df: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by country."""
    return fraud_rates(geolocated_df, "country")


def with_country_count(countries_df: DataFrame) -> DataFrame:
    """Add the total number of countries to the output of :func:`by_country`."""
    return countries_df.withColumn(
        "country_count", count("*").over(Window.partitionBy())
    )


def top_by_count(countries_df: DataFrame, limit: int = TOP_COUNTRIES) -> DataFrame:
    """Return the top countries by fraud count."""
    return top_ranked(countries_df, limit, desc("fraud_count"), "country")


def top_by_rate(
    countries_df: DataFrame,
    min_transactions: int = MIN_TRANSACTIONS,
    limit: int = TOP_COUNTRIES,
) -> DataFrame:
    """Return the top countries by fraud rate, requiring ``min_transactions`` for reliability."""
    is_eligible = (col("total_transactions") >= min_transactions) & col(
        "fraud_rate"
    ).isNotNull()
    return top_ranked(
        countries_df.filter(is_eligible), limit, desc("fraud_rate"), "country"
    )


def by_category(
    purchases_df: DataFrame, columns: Sequence[str] = PURCHASE_CATEGORIES
) -> DataFrame:
    """Aggregate fraud metrics by each string column's trimmed, non-null values in one scan."""
    trimmed_df = purchases_df.select(
        "class", *[strip(col(name)).alias(name) for name in columns]
    )
    long_df = trimmed_df.unpivot("class", list(columns), "column_name", "category")
    return fraud_rates(
        long_df.filter(col("category").isNotNull()), "column_name", "category"
    )


def commonest_categories(categories_df: DataFrame, limit: int = 8) -> DataFrame:
    """Return each column's most frequent values from the output of :func:`by_category`."""
    window = Window.partitionBy("column_name").orderBy(
        desc("total_transactions"), "category"
    )
    return categories_df.select(
        "column_name",
        row_number().over(window).alias("rank"),
        "category",
        col("total_transactions").alias("row_count"),
    ).filter(col("rank") <= limit)


def by_hour_and_weekday(purchases_df: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by hour of day and by day of week in one scan."""
    time_features_df = add_hour_and_weekday(
        purchases_df.filter(col("purchase_time").isNotNull())
    )
    long_df = time_features_df.unpivot(
        "class", ["hour_of_day", "day_of_week"], "dimension", "slot"
    )
    return fraud_rates(long_df, "dimension", "slot")


def shared_devices(purchases_df: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Return fraud metrics for devices used by at least ``min_accounts`` accounts.

    Device IDs are trimmed, and null or blank IDs are excluded. Purchases are pre-aggregated by
    device and account, so a high-volume device doesn't create a large group.
    """
    device_id = strip(col("device_id"))
    by_device = purchases_df.filter(device_id != "").groupBy(
        device_id.alias("device_id")
    )
    devices_df = by_device.agg(
        count_distinct("user_id").alias("accounts"), *_fraud_aggregates()
    )
    return devices_df.filter(col("accounts") >= min_accounts)


def by_velocity(velocity_df: DataFrame, limit: int = 10) -> DataFrame:
    """Aggregate fraud metrics for the ``limit`` lowest observed values of ``txn_count_24h``."""
    return (
        fraud_rates(velocity_df, "txn_count_24h").orderBy("txn_count_24h").limit(limit)
    )


def _fraud_aggregates() -> list[Column]:
    fraud_count = count_if(col("class") == 1)
    aggregates = (count("*"), fraud_count, try_divide(fraud_count, count("class")))
    return [aggregate.alias(name) for name, aggregate in zip(MEASURES, aggregates)]
