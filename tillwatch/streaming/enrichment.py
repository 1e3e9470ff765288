"""Deduplicate a stream of purchases and enrich it with country and time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.features import add_time_features
from tillwatch.operators.geo import CountryLookup
from tillwatch.sources import files
from tillwatch.sources.tables import read_table
from tillwatch.streaming.streams import append_to_table

_TABLE = "enriched_purchases"


def start(
    purchases: DataFrame, ip_ranges: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Enrich each purchase and append it to ``enriched_purchases`` exactly once."""
    geolocated_df = (
        CountryLookup.build(ip_ranges)
        .stored()
        .locate(purchases.dropDuplicates(["txn_id"]))
    )
    return append_to_table(add_time_features(geolocated_df), output, _TABLE, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the purchases enriched so far."""
    return read_table(spark, files.join(output, _TABLE))
