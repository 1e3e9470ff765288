"""Maintain each purchase's 24-hour account velocity over an out-of-order stream.

The output table is the only state. Keeping account history in a state store would cause skew by
sending a hot account to a single task. Instead, each micro-batch recomputes only the days around
its purchases, using the same operator that splits hot accounts in batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.updates import (
    PURCHASE_DAY,
    get_recompute_scope,
    compute_velocity_upserts,
)
from tillwatch.operators.velocity import add_velocity
from tillwatch.runtime import cached
from tillwatch.sources import files
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.streaming.streams import start_stream


def start(
    purchases: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert new and updated counts into ``velocities``. Reprocessing a row is idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _get_velocities_table(batch_df.sparkSession, output)
        last_commit = table.last_commit()
        if last_commit < 0:
            table.replace(add_velocity(batch_df.distinct()), batch_id)
        elif last_commit < batch_id:
            with cached(batch_df.distinct()) as incoming_df:
                existing_df = table.read(table.parts_of(incoming_df, margin=1))
                with cached(get_recompute_scope(existing_df, incoming_df)) as scope_df:
                    table.upsert(
                        compute_velocity_upserts(scope_df).drop("old_count"), batch_id
                    )

    events = purchases.select("txn_id", "user_id", "purchase_time")
    writer = events.writeStream.foreachBatch(process_batch)
    return start_stream(purchases.sparkSession, writer, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all processed purchases with their current ``txn_count_24h``."""
    return _get_velocities_table(spark, output).read()


def _get_velocities_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(output, "velocities"), ["txn_id"], split_by=PURCHASE_DAY
    )
