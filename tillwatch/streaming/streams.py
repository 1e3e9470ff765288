"""Helpers for reading streaming sources and starting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillwatch.sources import files, schemas

FILES_PER_BATCH = 1000

# State grows with every purchase, so use RocksDB to keep it on disk and off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: schemas.Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.to_ddl(schema))
        .parquet(str(folder))
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files as they arrive in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema("value string")
        .text(str(folder))
    )


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as '1 minute'.

    If ``every`` is None, process all available data and stop.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_path = files.join(output, "checkpoint")
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to_table(
    df: DataFrame, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table, with exactly-once semantics for Spark readers."""
    writer = df.writeStream.format("parquet").option("path", files.join(output, name))
    return start_stream(df.sparkSession, writer, output, every)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
