"""Strict CSV ingestion in which every record is either accepted or rejected with a reason.

Spark's CSV reader silently repairs malformed quotes, accepts padded numbers and drops blank
records. Files are therefore read as text lines, which still splits large files across tasks,
and parsed with column expressions. Spark's CSV reader is only used for exports with line breaks
inside quoted fields.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sequence,
    size,
    struct,
    url_decode,
    when,
)

from tillwatch.errors import InputError
from tillwatch.functions.addresses import parse_address
from tillwatch.functions.columns import prevent_inlining
from tillwatch.functions.text import (
    has_unclosed_quote,
    join_record,
    parse_decimal,
    parse_exported_double,
    parse_exported_integer,
    parse_integer,
    parse_truncated,
    split_record,
)
from tillwatch.functions.times import parse_iso_timestamp, parse_timestamp
from tillwatch.runtime import materialize
from tillwatch.sources import files, schemas

_MAX_REPEAT_CHUNK_SIZE = 65_536


@dataclass(frozen=True)
class FieldSpec:
    """Parsing and validation rules for a field. ``parse`` returns null for invalid input.

    Invalid input rejects the record unless the field is ``lenient``. Values listed in ``missing``
    are read as null, and reject the record only if the field is ``required``.
    """

    parse: Callable[[Column], Column]
    lenient: bool = False
    required: bool = False
    missing: tuple[str, ...] = ("",)


FIELD_TYPES: Mapping[str, FieldSpec] = {
    "string": FieldSpec(lambda text: text, lenient=True),
    "int": FieldSpec(partial(parse_integer, data_type="int")),
    "bigint": FieldSpec(parse_integer),
    "double": FieldSpec(parse_decimal),
    "timestamp_ntz": FieldSpec(parse_timestamp, lenient=True),
}

# Tokens that databases and DataFrame libraries write for null numeric values.
_NUMERIC_NULL_TOKENS = ("", "NaN", "nan", "NA", "N/A", "NULL", "null")

# Table exports allow more numeric and timestamp formats than a shop's own files.
EXPORT_TYPES: Mapping[str, FieldSpec] = {
    "string": FIELD_TYPES["string"],
    "int": FieldSpec(
        partial(parse_exported_integer, data_type="int"), missing=_NUMERIC_NULL_TOKENS
    ),
    "bigint": FieldSpec(parse_exported_integer, missing=_NUMERIC_NULL_TOKENS),
    "double": FieldSpec(parse_exported_double, missing=_NUMERIC_NULL_TOKENS),
    "timestamp_ntz": FieldSpec(parse_iso_timestamp, lenient=True),
}

Layout = Mapping[str, FieldSpec]


def build_layout(
    schema: schemas.Schema, types: Mapping[str, FieldSpec] = FIELD_TYPES
) -> Layout:
    """Map each column in a schema to the field spec for its data type."""
    return {name: types[data_type] for name, data_type in schema.items()}


PURCHASE_LAYOUT = build_layout(schemas.PURCHASE_FILES)
PURCHASE_EXPORT_LAYOUT: Layout = {
    **build_layout(schemas.PURCHASE_UPDATES, EXPORT_TYPES),
    "txn_id": FieldSpec(parse_exported_integer, required=True),
    "ip_address": FieldSpec(
        lambda text: coalesce(parse_exported_double(text), parse_address(text)),
        lenient=True,
    ),
}
IP_RANGE_LAYOUT: Layout = {
    "lower_bound_ip_address": FieldSpec(parse_truncated, required=True),
    "upper_bound_ip_address": FieldSpec(parse_truncated, required=True),
    "country": FIELD_TYPES["string"],
}


@dataclass(frozen=True)
class CsvBatch:
    """CSV files that share a header. ``records`` has each record's ``file_name`` and ``line``."""

    header: Sequence[str]
    records: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        location: str,
        required_columns: Sequence[str] = (),
        line_breaks: bool = False,
    ) -> CsvBatch:
        """Read a file or directory. Each file must start with a header with ``required_columns``.

        If ``line_breaks`` is true, quoted fields may span multiple lines.
        """
        if not files.exists(spark, location):
            raise InputError(f"there are no files at {location}")
        lines_df = select_file_lines(spark.read.text(str(location)))
        first_row = lines_df.filter("in_first_block").first()
        header_line = (
            ",".join(required_columns) if first_row is None else first_row["line"]
        )
        header = next(csv.reader([header_line]))
        schemas.require_columns(header, required_columns, f"the header in {location}")

        is_header = col("line") == header_line
        file_stats_df = materialize(inspect_files(lines_df, is_header))
        headerless_file = F.min(when(~col("has_header"), col("file_name")))
        bad_file, unclosed_count = file_stats_df.agg(
            headerless_file, F.sum("open_lines")
        ).first()
        if bad_file:
            raise InputError(
                f"the first line of {bad_file} lacks the header {header_line!r}"
            )
        if line_breaks and unclosed_count:
            return cls(header, _read_multiline_records(spark, location, len(header)))
        return cls(header, drop_headers(lines_df, is_header, file_stats_df))

    def fields(self) -> DataFrame:
        """Split records into ``fields``, adding a rejection ``reason`` for malformed records."""
        fields = col("fields")
        reason = when(fields.isNull(), "broken quoting").when(
            size(fields) != len(self.header),
            format_string(f"%d fields instead of {len(self.header)}", size(fields)),
        )
        split_fields = prevent_inlining(split_record(col("line"))).alias("fields")
        return self.records.select("file_name", "line", split_fields).withColumn(
            "reason", reason
        )

    def parse(self, layout: Layout) -> DataFrame:
        """Parse each record into a typed ``row``, with a rejection ``reason`` if it is invalid."""
        raw_values = {name: get("fields", self.header.index(name)) for name in layout}
        is_present = {
            name: ~raw_values[name].isin(*spec.missing) for name, spec in layout.items()
        }
        parsed_values = [
            spec.parse(when(is_present[name], raw_values[name])).alias(name)
            for name, spec in layout.items()
        ]
        reasons = [col("reason")]
        for name, spec in layout.items():
            if not spec.lenient:
                must_parse = is_present[name] | spec.required
                reasons.append(
                    when(must_parse & col("row")[name].isNull(), f"bad {name}")
                )
        typed_df = self.fields().withColumn(
            "row", prevent_inlining(struct(*parsed_values))
        )
        return typed_df.select(
            "file_name", "line", "row", coalesce(*reasons).alias("reason")
        )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records as typed columns, along with their ``file_name``."""
    return parsed_df.filter(col("reason").isNull()).select("file_name", "row.*")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their file name, raw line and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Select the lines of a batch or streaming text source with their source file metadata."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        _file_name(),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        col("value").alias("line"),
    )


def inspect_files(lines_df: DataFrame, is_header: Column) -> DataFrame:
    """Return header and quoting statistics per file. ``lines_df`` must still be in scan order.

    Reports whether the first line is a header (``has_header``), the header text (``line``), and
    the counts of header lines (``headers``) and lines with an unclosed quote (``open_lines``).
    """
    position = when(col("in_first_block"), monotonically_increasing_id())
    line = col("line")
    line_stats_df = (
        lines_df.withColumn("position", position)
        .groupBy("path", "file_name", when(is_header, line).alias("header"))
        .agg(
            count("*").alias("lines"),
            F.min("position").alias("position"),
            count_if(has_unclosed_quote(line)).alias("open_lines"),
        )
    )
    is_header_group = col("header").isNotNull()
    return line_stats_df.groupBy("path", "file_name").agg(
        min_by(is_header_group, "position").alias("has_header"),
        F.max("header").alias("line"),
        F.sum(when(is_header_group, col("lines"))).alias("headers"),
        F.sum("open_lines").alias("open_lines"),
    )


def drop_headers(
    lines_df: DataFrame, is_header: Column, file_stats_df: DataFrame
) -> DataFrame:
    """Drop empty lines and each file's leading header. Mid-file headers are kept as records."""
    repeat_count = col("headers") - col("has_header").cast("int")
    chunk_starts = explode(
        sequence(lit(1), repeat_count, lit(_MAX_REPEAT_CHUNK_SIZE))
    ).alias("first")
    indices = explode(
        sequence(
            "first", least(col("first") + (_MAX_REPEAT_CHUNK_SIZE - 1), repeat_count)
        )
    )
    repeated_headers_df = (
        file_stats_df.filter(repeat_count > 0)
        .select("*", chunk_starts)
        .select("file_name", "line", indices)
    )
    records_df = lines_df.filter(~is_header & (col("line") != "")).select(
        "file_name", "line"
    )
    return records_df.unionByName(repeated_headers_df.select(records_df.columns))


def write_csv(
    df: DataFrame, output_dir: str, name: str, compression: str | None = None
) -> str:
    """Write a DataFrame as CSV to ``name`` under ``output_dir`` and return the output path.

    Nulls and empty strings both become empty fields. All other values round-trip unchanged.
    """
    location = files.join(output_dir, name)
    df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        location,
        mode="overwrite",
        compression=compression,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return location


def _read_multiline_records(
    spark: SparkSession, location: str, width: int
) -> DataFrame:
    """Read with Spark's multiline CSV reader. Files are not splittable, so each is one task."""
    field_names = [f"field_{index}" for index in range(width)]
    parsed_df = spark.read.csv(
        str(location),
        schemas.to_ddl(dict.fromkeys([*field_names, "corrupt"], "string")),
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="corrupt",
    )
    line = coalesce("corrupt", join_record(array(*field_names)))
    return materialize(parsed_df.select(_file_name(), line.alias("line")))


def _file_name() -> Column:
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(escaped_name).alias("file_name")
