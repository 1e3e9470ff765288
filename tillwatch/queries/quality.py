"""Data quality queries that profile and clean the raw inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.text import strip
from tillwatch.operators import cleaning, geo, profiling
from tillwatch.operators.splitting import sample_exactly
from tillwatch.queries.warehouse import Warehouse
from tillwatch.runtime import materialize

log = logging.getLogger(__name__)

SAMPLE_SIZE = 5000


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the raw inputs."""
    warehouse = Warehouse(spark, sf_dir)
    table_names = ("shop_transactions", "ip_ranges", "card_transactions")
    return profiling.profile_tables(
        {name: warehouse.table(name) for name in table_names}
    )


def fix_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse timestamps and trim whitespace in the legacy transactions."""
    return cleaning.normalize_types(
        Warehouse(spark, sf_dir).table("legacy_transactions")
    )


def imputation_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median or mode used to impute each purchase column."""
    return cleaning.compute_fill_values(
        Warehouse(spark, sf_dir).table("shop_transactions")
    )


def remove_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the legacy transactions and count the occurrences of each row."""
    deduped_df = cleaning.deduplicate_with_counts(
        Warehouse(spark, sf_dir).table("legacy_transactions")
    )
    deduped_df = materialize(deduped_df)
    log.info(
        "%d rows before, %d after, %d removed",
        *cleaning.summarise_duplicates(deduped_df),
    )
    return deduped_df


def clean_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full cleaning pipeline on the legacy transactions."""
    return cleaning.clean(Warehouse(spark, sf_dir).table("legacy_transactions"))


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and missing values in the legacy transactions after each cleaning step."""
    raw_df = Warehouse(spark, sf_dir).table("legacy_transactions")
    cleaner = cleaning.Cleaner.fit(raw_df)
    return cleaner.audit(raw_df, cleaner.clean(raw_df))


def clean_card_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate card payments and impute missing values with exact medians."""
    return cleaning.clean(Warehouse(spark, sf_dir).table("card_transactions"))


def approx_fill_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate medians of all card feature columns in a single scan."""
    payments_df = Warehouse(spark, sf_dir).table("card_transactions")
    return profiling.approx_medians(
        payments_df, payments_df.drop("card_txn_id", "class").columns
    )


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of countries, users and devices, per day and overall."""
    warehouse = Warehouse(spark, sf_dir)
    geolocated_df = geo.geolocate(
        warehouse.table("shop_transactions"), warehouse.table("ip_ranges")
    )
    cols_to_count = {
        "countries": col("country"),
        "users": col("user_id"),
        "devices": strip(col("device_id")),
    }
    return profiling.approx_distinct_by_day(
        geolocated_df, "purchase_time", cols_to_count
    )


def ip_range_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag duplicate, shadowed, inverted and truncated IP ranges and report effective bounds."""
    return geo.audit_ranges(Warehouse(spark, sf_dir).table("ip_ranges"))


def sample_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible, uniform sample of exactly 5000 purchases."""
    raw_df = Warehouse(spark, sf_dir).table("shop_transactions")
    projected_df = raw_df.select("txn_id", "user_id", "purchase_time", "class")
    return sample_exactly(projected_df, SAMPLE_SIZE, "txn_id")
