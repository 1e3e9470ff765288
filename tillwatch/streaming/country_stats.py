"""Maintain per-country fraud stats from a stream of chargebacks, corrections and late purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from tillwatch.frames import union_all
from tillwatch.operators.geo import CountryLookup
from tillwatch.operators.updates import get_stored_versions
from tillwatch.plans.current_tables import CurrentPurchases
from tillwatch.sources import files
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.streaming.streams import start_stream

_COUNT_COLUMNS = ("total_transactions", "labelled", "fraud_count")


def start(
    purchases: DataFrame,
    updates: DataFrame,
    ip_ranges: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Bootstrap from static ``purchases``, then apply a stream of ``updates``.

    Each micro-batch is merged into ``current_purchases``. Then ``country_tallies`` is updated
    incrementally by adding the new row versions and subtracting the ones they replaced. A replayed
    batch skips any step that it has already committed.
    """
    spark = purchases.sparkSession
    lookup = CountryLookup.build(ip_ranges).stored()
    current = CurrentPurchases(spark, files.join(output, "current_purchases"), lookup)
    counts_table = _get_counts_table(spark, output)
    current.start(purchases)
    if counts_table.last_commit() < 0:
        counts_table.replace(
            _aggregate_deltas(_compute_count_deltas(current.table.read(), 1))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit = batch_id + 1
        if current.table.last_commit() < commit:
            current.merge(batch_df, commit)
        if counts_table.last_commit() < commit:
            added_df = current.table.changes(commit)
            previous_df = current.table.read(
                current.table.parts_of(added_df), as_of=commit - 1
            )
            removed_df = get_stored_versions(previous_df, added_df)
            combined_df = union_all(
                [
                    counts_table.read(),
                    _compute_count_deltas(added_df, 1),
                    _compute_count_deltas(removed_df, -1),
                ]
            )
            counts_table.replace(_aggregate_deltas(combined_df), commit)

    return start_stream(
        spark, updates.writeStream.foreachBatch(process_batch), output, every
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the purchase count, fraud count and fraud rate of each country with purchases."""
    rate = try_divide("fraud_count", "labelled")
    return (
        _get_counts_table(spark, output)
        .read()
        .withColumn("fraud_rate", rate)
        .drop("labelled")
    )


def _get_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, files.join(output, "country_tallies"), ["country"])


def _compute_count_deltas(purchases: DataFrame, sign: int) -> DataFrame:
    """Return each purchase's signed contribution to its country's counts."""
    flags = (lit(True), col("class").isNotNull(), col("class").eqNullSafe(1))
    deltas = [
        (flag.cast("bigint") * sign).alias(name)
        for name, flag in zip(_COUNT_COLUMNS, flags)
    ]
    return purchases.select("country", *deltas)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("country").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return totals.filter(col("total_transactions") > 0)
