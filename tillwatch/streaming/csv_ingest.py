"""Ingest purchase CSV files exactly once as they arrive, with a load report per file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, replace, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch.frames import create_small_df
from tillwatch.runtime import broadcast_if_small, cached, run_concurrently
from tillwatch.sources import csv_files, files
from tillwatch.sources.csv_files import PURCHASE_LAYOUT, CsvBatch
from tillwatch.sources.tables import read_table, write_table
from tillwatch.streaming.streams import start_stream

_REPORT_TABLE = "load_report"
_REPORT_SCHEMA = (
    "file_name string, accepted_rows bigint, rejected_rows bigint, fraud_rows bigint,"
    " last_purchase timestamp_ntz"
)


def start(text_df: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Route a text stream's records to ``accepted`` or ``quarantine`` and write a load report.

    Each micro-batch overwrites its own partition of those tables, so replays are idempotent. A file
    that doesn't start with the expected header is quarantined in full so it can't block the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        header = list(PURCHASE_LAYOUT)
        is_header = replace(col("line"), lit('"')) == ",".join(header)
        with cached(csv_files.inspect_files(batch_df, is_header)) as file_stats:
            records = csv_files.drop_headers(batch_df, is_header, file_stats)
            parsed_df = _reject_headerless_files(
                CsvBatch(header, records).parse(PURCHASE_LAYOUT), file_stats
            )
            with cached(parsed_df):
                tables = {
                    "accepted": csv_files.get_accepted_records(parsed_df),
                    "quarantine": csv_files.get_rejected_records(parsed_df),
                    _REPORT_TABLE: _build_load_report(parsed_df, file_stats),
                }
                writes = [
                    partial(
                        write_table, df, files.join(output, name), f"batch={batch_id}"
                    )
                    for name, df in tables.items()
                ]
                run_concurrently(batch_df.sparkSession, *writes)

    writer = csv_files.select_file_lines(text_df).writeStream.foreachBatch(
        process_batch
    )
    return start_stream(text_df.sparkSession, writer, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the load report, which has one row per ingested file."""
    path = files.join(output, _REPORT_TABLE)
    if not files.exists(spark, path):
        return create_small_df(spark, [], _REPORT_SCHEMA)
    return read_table(spark, path).drop("batch")


def _reject_headerless_files(parsed_df: DataFrame, file_stats: DataFrame) -> DataFrame:
    header_error = lit("file lacks the expected header").alias("verdict")
    headerless_files = file_stats.filter(~col("has_header")).select(
        "file_name", header_error
    )
    joined_df = parsed_df.join(
        broadcast_if_small(headerless_files), "file_name", "left"
    )
    return joined_df.withColumn("reason", coalesce("verdict", "reason")).drop("verdict")


def _build_load_report(parsed_df: DataFrame, file_stats: DataFrame) -> DataFrame:
    is_valid = col("sound")
    records = parsed_df.select(
        "file_name", col("reason").isNull().alias("sound"), "row"
    )
    return (
        records.unionByName(file_stats.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(is_valid).alias("accepted_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            count_if(is_valid & (col("row.class") == 1)).alias("fraud_rows"),
            F.max(when(is_valid, col("row.purchase_time"))).alias("last_purchase"),
        )
    )
