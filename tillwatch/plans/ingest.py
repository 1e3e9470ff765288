"""Ingest CSV batches into typed tables, quarantining invalid records.

Each job parses its input once, writes the ``records`` table, and returns its ``accepted=true``
partition. Rejected records are listed in the ``quarantine`` table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, posexplode, struct, when

from tillwatch.errors import InputError
from tillwatch.frames import create_small_df
from tillwatch.functions.text import parse_decimal, parse_integer
from tillwatch.sources import csv_files, files, schemas
from tillwatch.sources.csv_files import CsvBatch
from tillwatch.sources.tables import deduplicate_column_names, read_table, write_table

log = logging.getLogger(__name__)

_METADATA_COLUMNS = ("file_name", "accepted", "rejection")


def ingest_purchases(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Ingest purchase CSVs. Invalid numbers reject the record; invalid timestamps become null."""
    layout = csv_files.PURCHASE_LAYOUT
    batch = CsvBatch.read(spark, location, list(layout))
    if "txn_id" in batch.header:
        layout = {"txn_id": csv_files.FieldSpec(parse_integer, required=True), **layout}
    return _write_parsed_records(batch.parse(layout), output)


def ingest_ip_ranges(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Ingest IP range CSVs, whose bounds are often formatted as decimals."""
    layout = csv_files.IP_RANGE_LAYOUT
    return _write_parsed_records(
        CsvBatch.read(spark, location, list(layout)).parse(layout), output
    )


def ingest_inferred(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Ingest CSVs with schema inference, writing the inferred schema to the ``columns`` table."""
    batch = CsvBatch.read(spark, location)
    if not batch.header:
        raise InputError(f"there is no header in {location}")
    records = batch.fields()
    valid_records = records.filter(col("reason").isNull())
    column_stats = write_table(
        _infer_columns(valid_records, batch.header), output, "columns"
    )
    types = dict(column_stats.select("column_no", "data_type").collect())

    def cast_field(index: int) -> Column:
        text = get("fields", index)
        return (
            when(text != "", text)
            if types[index] == "string"
            else text.try_cast(types[index])
        )

    names = deduplicate_column_names(batch.header, _METADATA_COLUMNS)
    row = struct(*[cast_field(index).alias(name) for index, name in enumerate(names)])
    return _write_parsed_records(records.withColumn("row", row), output).drop(
        "file_name"
    )


def load_purchases(
    spark: SparkSession, location: str, workspace: str, label: str | None = "class"
) -> DataFrame:
    """Load purchases from a table or a CSV export, which is first ingested under ``workspace``.

    Both sources yield the same rows. In an export, timestamps may have fractional seconds, and NaN
    and unparseable timestamps or IP addresses become null. Timestamps and IP addresses that a table
    stores as strings are left for the cleaning step to parse. The ``label`` column is renamed to
    ``class``; pass None if no label is required.
    """
    required_types = {
        name: dtype
        for name, dtype in schemas.PURCHASE_FIELDS.items()
        if name != "class"
    }
    required_types |= {} if label is None else {label: "int"}
    if _contains_csv(spark, location):
        batch = CsvBatch.read(spark, location, list(required_types), line_breaks=True)
        source_types = {
            name: "string"
            for name in batch.header
            if name not in ("", *_METADATA_COLUMNS)
        }
        layout = csv_files.build_layout(
            source_types | required_types, csv_files.EXPORT_TYPES
        )
        layout = {
            name: csv_files.PURCHASE_EXPORT_LAYOUT.get(name, layout[name])
            for name in layout
        }
        ingested = _write_parsed_records(
            batch.parse(layout), files.join(workspace, "ingested_purchases")
        )
        purchases = ingested.drop("file_name")
    else:
        table = read_table(spark, location)
        source_types = dict(table.dtypes)
        for name in ("signup_time", "purchase_time", "ip_address"):
            if source_types.get(name) == "string":
                required_types[name] = "string"
        purchases = schemas.conform_to_schema(
            table, source_types | required_types, str(location)
        )
    if label in (None, "class"):
        return purchases
    return purchases.drop("class").withColumnRenamed(label, "class")


def load_ip_ranges(spark: SparkSession, location: str, workspace: str) -> DataFrame:
    """Load IP ranges from a table or from CSV files, which are ingested under ``workspace``."""
    if _contains_csv(spark, location):
        layout = csv_files.IP_RANGE_LAYOUT
        parsed = CsvBatch.read(spark, location, list(layout), line_breaks=True).parse(
            layout
        )
        return _write_parsed_records(
            parsed, files.join(workspace, "ingested_ip_ranges")
        ).drop("file_name")
    return read_table(spark, location, schemas.IP_RANGES)


def load_any(spark: SparkSession, location: str, workspace: str) -> DataFrame:
    """Load a table or CSV files with any schema. CSV files are ingested under ``workspace``."""
    if _contains_csv(spark, location):
        return ingest_inferred(spark, location, files.join(workspace, "ingested"))
    return read_table(spark, location)


def _contains_csv(spark: SparkSession, location: str) -> bool:
    if str(location).rstrip("/").endswith((".csv", ".csv.gz")):
        return True
    return bool(files.glob_paths(spark, location, "*.{csv,csv.gz}"))


def _write_parsed_records(parsed: DataFrame, output: str) -> DataFrame:
    """Write all records in one pass; return the accepted ones, each with its ``file_name``."""
    is_accepted = col("reason").isNull()
    rejection = when(~is_accepted, struct("line", "reason")).alias("rejection")
    records = parsed.select(
        "file_name", "row.*", rejection, is_accepted.alias("accepted")
    )
    stored = write_table(records, output, "records", partition_by=["accepted"])
    rejected = stored.filter("not accepted").select("file_name", "rejection.*")
    if rejected_count := write_table(rejected, output, "quarantine").count():
        log.warning(
            "%d records were set aside in %s",
            rejected_count,
            files.join(output, "quarantine"),
        )
    return stored.filter("accepted").drop("accepted", "rejection")


def _infer_columns(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Profile each column and infer its narrowest compatible type: bigint, double or string."""
    text = col("text")
    exploded = records.select(posexplode("fields").alias("column_no", "text"))
    column_stats = (
        exploded.withColumn("number", parse_decimal(text))
        .groupBy("column_no")
        .agg(
            count("*").alias("row_count"),
            count_if(text != "").alias("values"),
            count("number").alias("numbers"),
            count(parse_integer(text)).alias("integers"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    schema = "column_no int, column_name string"
    header_df = create_small_df(records.sparkSession, enumerate(header), schema)
    value_count = col("values")
    is_numeric = col("numbers") == col("values")
    is_integer = (value_count > 0) & (col("integers") == value_count)
    data_type = (
        when(is_integer, "bigint").when(is_numeric, "double").otherwise("string")
    )
    return (
        header_df.join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "values", "numbers"])
        .select(
            "column_no",
            "column_name",
            data_type.alias("data_type"),
            "row_count",
            (col("row_count") - value_count).alias("null_count"),
            *[
                when(is_numeric, col(name)).alias(name)
                for name in ("min_value", "max_value")
            ],
        )
    )
