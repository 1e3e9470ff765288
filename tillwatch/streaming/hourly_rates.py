"""Monitor purchase counts and the fraud rate per clock hour and sales channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.text import strip
from tillwatch.functions.times import truncate_to_hour
from tillwatch.operators.fraud_rates import fraud_rates
from tillwatch.sources import files
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.streaming.streams import start_stream

_KEYS = ("hour_start", "source")


def start(
    purchases: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert into ``hourly_rates``. Late purchases update their hour; duplicates are ignored."""
    table = _get_rates_table(purchases.sparkSession, output)
    events = purchases.dropna(subset=["purchase_time", "source"]).select(
        "txn_id",
        "class",
        truncate_to_hour(col("purchase_time")).alias("hour_start"),
        strip(col("source")).alias("source"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_commit() < batch_id:
            table.upsert(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()

    rates = fraud_rates(events.dropDuplicates(["txn_id"]), *_KEYS)
    writer = rates.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_stream(purchases.sparkSession, writer, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly purchase counts and fraud rates."""
    return _get_rates_table(spark, output).read()


def _get_rates_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, files.join(output, "hourly_rates"), _KEYS)
