"""Purchase feature queries: IP parsing, geolocation, time, velocity and one-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwatch.functions.addresses import address_column
from tillwatch.operators import features, velocity
from tillwatch.operators.cleaning import normalize_types
from tillwatch.operators.encoding import OneHotEncoding
from tillwatch.plans import geo_table, preprocess
from tillwatch.queries.warehouse import Warehouse
from tillwatch.runtime import create_scratch_dir
from tillwatch.sources.tables import build_feature_names_table, write_table


def ip_to_integer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct legacy IP string with its integer value, if parseable, and row count."""
    raw_df = (
        Warehouse(spark, sf_dir)
        .table("legacy_transactions")
        .dropna(subset="ip_address")
    )
    ip_counts = raw_df.groupBy("ip_address").agg(count("*").alias("row_count"))
    return ip_counts.select(
        "ip_address", address_column(ip_counts).alias("ip_int"), "row_count"
    )


def geolocate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each purchase with the country of its IP address."""
    geolocated = Warehouse(spark, sf_dir).located_purchases()
    return geolocated.select(
        "txn_id", address_column(geolocated).alias("ip_int"), "country"
    )


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each purchase's hour, weekday and time since signup."""
    timestamp_cols = ("signup_time", "purchase_time")
    features_df = features.add_time_features(
        Warehouse(spark, sf_dir).purchases(*timestamp_cols)
    )
    return features_df.withColumn(
        "hours_since_signup", features.hours_since_signup()
    ).drop(*timestamp_cols)


def velocity_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each purchase with its account's purchase count over the preceding 24 hours."""
    return velocity.add_velocity(
        Warehouse(spark, sf_dir).purchases("user_id", "purchase_time")
    )


def velocity_by_device_and_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each purchase with rolling purchase counts for its device and IP, across accounts."""
    purchases = Warehouse(spark, sf_dir).purchases(
        "purchase_time", "device_id", "ip_address"
    )
    return velocity.device_and_ip_velocity(purchases)


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each purchase's source, browser and sex; save the ordered indicator names."""
    categorical_cols = features.PURCHASE_CATEGORIES
    raw_df = Warehouse(spark, sf_dir).table("shop_transactions")
    normalized = normalize_types(raw_df.select("txn_id", *categorical_cols))
    encoding = OneHotEncoding.fit(normalized, categorical_cols)
    output = create_scratch_dir(spark, "encoding")
    write_table(
        build_feature_names_table(spark, encoding.names), output, "indicator_names"
    )
    return normalized.distinct().select(
        "txn_id",
        encoding.indicators("int").alias("encoded"),
        encoding.active_names().alias("active_names"),
    )


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the unscaled feature matrix for cleaned purchases; return it with the feature count."""
    output = create_scratch_dir(spark, "feature-matrix")
    geolocated = geo_table.build(
        spark, *Warehouse(spark, sf_dir).shop_inputs(), output
    ).rows
    matrix, layout = preprocess.write_feature_matrix(geolocated, output)
    return matrix.withColumn("feature_count", lit(len(layout.names))).drop("features")
