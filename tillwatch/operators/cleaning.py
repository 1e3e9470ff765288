"""Data cleaning in a fixed order: normalise types, impute, drop incomplete rows, deduplicate."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.functions.columns import explode_rows, column, nan_to_null, sum_columns
from tillwatch.functions.text import strip
from tillwatch.functions.times import parse_timestamp
from tillwatch.operators.order_statistics import exact_medians
from tillwatch.operators.profiling import column_profile
from tillwatch.runtime import run_concurrently
from tillwatch.sources import files
from tillwatch.sources.tables import MAX_FEATURES, read_table, write_table

# A string column is parsed as a timestamp if its lowercase name contains one of these keywords.
TIME_COLUMN_KEYWORDS = ("time", "date")
# Row identifiers, which are never imputed.
ROW_ID_COLUMNS = ("txn_id", "card_txn_id")
# Fractional values are meaningless in these columns, so their medians are rounded down.
INTEGER_COLUMNS = ("user_id", "class")

_FILL_VALUES_TABLE = "fill_values"


def normalize_types(df: DataFrame) -> DataFrame:
    """Trim strings, parse string time columns as timestamps, and replace NaN with null."""

    def normalize_column(field: StructField) -> Column:
        if not isinstance(field.dataType, StringType):
            return nan_to_null(field)
        trimmed = strip(column(field.name))
        is_time_column = any(
            keyword in field.name.lower() for keyword in TIME_COLUMN_KEYWORDS
        )
        return parse_timestamp(trimmed) if is_time_column else trimmed

    return df.select([normalize_column(field).alias(field.name) for field in df.schema])


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column, leaving other values unchanged."""
    return df.select([nan_to_null(field).alias(field.name) for field in df.schema])


def drop_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column.

    ``dropna`` is one predicate over all columns, from which the optimiser derives exponentially
    many constraints on a wide table. Per-column predicates avoid this and are pushed down.
    """
    return df.filter(reduce(and_, [column(name).isNotNull() for name in df.columns]))


def compute_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Return each string column's mode (smallest value on ties), omitting all-null columns."""
    if not names:
        return {}
    values_df = df.select(
        posexplode(array(*map(column, names))).alias("position", "value")
    )
    counts_df = (
        values_df.filter(col("value").isNotNull()).groupBy("position", "value").count()
    )
    mode = F.min(struct(-col("count"), "value"))["value"]
    return {
        names[pos]: value
        for pos, value in counts_df.groupBy("position").agg(mode).collect()
    }


@dataclass(frozen=True)
class Cleaner:
    """Per-column imputation values, fitted on one DataFrame and reusable on others."""

    medians: Mapping[str, float | Fraction | None]
    commonest: Mapping[str, str]
    whole_numbers: Collection[str] = INTEGER_COLUMNS

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        exclude: Collection[str] = ROW_ID_COLUMNS,
        integer_columns: Collection[str] = INTEGER_COLUMNS,
    ) -> Cleaner:
        """Compute exact medians and modes over all rows, including duplicates."""
        typed_df = normalize_types(raw_df)
        numeric_columns = _columns_of_type(typed_df, NumericType, exclude)
        medians, modes = run_concurrently(
            raw_df.sparkSession,
            partial(exact_medians, typed_df, numeric_columns),
            partial(
                compute_modes, typed_df, _columns_of_type(typed_df, StringType, exclude)
            ),
        )
        return cls(
            {name: medians.get(name) for name in numeric_columns},
            modes,
            integer_columns,
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fill values to ``directory``, with numbers as strings to preserve precision."""
        rows = [
            (name, True, None if n is None else str(n))
            for name, n in self.medians.items()
        ]
        rows += [(name, False, mode) for name, mode in self.commonest.items()]
        df = create_small_df(
            spark, rows, "column_name string, is_number boolean, value string"
        )
        is_integer = col("column_name").isin(*self.whole_numbers)
        write_table(
            df.withColumn("is_whole", is_integer).coalesce(1),
            directory,
            _FILL_VALUES_TABLE,
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Cleaner:
        """Load the fill values saved in ``directory``."""

        def parse_number(text: str | None) -> float | Fraction | None:
            return text and (Fraction(text) if text[-1].isdigit() else float(text))

        df = read_table(spark, files.join(directory, _FILL_VALUES_TABLE))
        rows = collect_at_most(df, MAX_FEATURES, "columns")
        return cls(
            {
                row["column_name"]: parse_number(row["value"])
                for row in rows
                if row["is_number"]
            },
            {row["column_name"]: row["value"] for row in rows if not row["is_number"]},
            tuple(row["column_name"] for row in rows if row["is_whole"]),
        )

    def fill(self, typed_df: DataFrame) -> DataFrame:
        """Impute missing values in a DataFrame with normalised types. Timestamps are never imputed.

        Imputed numeric columns become doubles, except ``whole_numbers``, which keep their type.
        """

        def impute_column(field: StructField) -> Column:
            name, value = field.name, column(field.name)
            if name in self.commonest:
                return coalesce(value, lit(self.commonest[name]))
            if name not in self.medians:
                return value
            median = self.medians[name]
            is_integer = name in self.whole_numbers
            convert, dtype = (
                (math.floor, field.dataType) if is_integer else (float, "double")
            )
            fill_value = lit(None if median is None else convert(median))
            return coalesce(value.cast(dtype), fill_value.cast(dtype))

        return typed_df.select(
            [impute_column(field).alias(field.name) for field in typed_df.schema]
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Run all four cleaning steps. The result contains no nulls or NaNs."""
        return drop_rows_with_nulls(self.fill(normalize_types(raw_df))).distinct()

    def audit(self, raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
        """Count rows and missing values after each step, in one scan plus a ``cleaned_df`` count."""

        def add_missing_count(df: DataFrame, stage: str) -> DataFrame:
            null_flags = [
                nan_to_null(df.schema[name]).isNull().cast("int")
                for name in raw_df.columns
            ]
            return df.withColumn(f"_{stage}", sum_columns(null_flags))

        typed_df = add_missing_count(
            normalize_types(add_missing_count(raw_df, "raw")), "typed"
        )
        totals_df = add_missing_count(self.fill(typed_df), "filled").agg(
            count("*").alias("rows"),
            count_if(col("_filled") == 0).alias("complete"),
            *[
                coalesce(F.sum(f"_{s}"), lit(0)).alias(s)
                for s in ("raw", "typed", "filled")
            ],
        )
        totals_df = totals_df.withColumn(
            "distinct", cleaned_df.agg(count("*")).scalar()
        )
        row_count = col("rows")
        complete_count = col("complete")
        distinct_count = col("distinct")
        zero = lit(0).cast("bigint")
        stages = [
            (0, "raw", row_count, col("raw"), zero),
            (1, "typed", row_count, col("typed"), zero),
            (2, "filled", row_count, col("filled"), zero),
            (3, "complete", complete_count, zero, row_count - complete_count),
            (4, "distinct", distinct_count, zero, complete_count - distinct_count),
        ]
        names = ("stage_no", "stage", "row_count", "missing_cells", "rows_removed")
        return totals_df.select(
            explode_rows(*[dict(zip(names, stage)) for stage in stages])
        )


def clean(raw_df: DataFrame) -> DataFrame:
    """Clean a DataFrame using fill values fitted on the same data."""
    return Cleaner.fit(raw_df).clean(raw_df)


def compute_fill_values(raw_df: DataFrame) -> DataFrame:
    """Return the missing-value count and fill value for each imputable column."""
    cleaner = Cleaner.fit(raw_df)
    typed_df = normalize_types(raw_df)
    medians = {
        name: float(value)
        for name, value in cleaner.medians.items()
        if value is not None
    }
    names = _columns_of_type(typed_df, (NumericType, StringType), ROW_ID_COLUMNS)
    fill_values_df = create_small_df(
        raw_df.sparkSession,
        [(name, medians.get(name), cleaner.commonest.get(name)) for name in names],
        "column_name string, fill_number double, fill_text string",
    )
    profile_df = column_profile(raw_df.select([column(name) for name in names]))
    return profile_df.select("column_name", "missing_count").join(
        fill_values_df, "column_name"
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``copies``, treating NaN as null."""
    return (
        replace_nans_with_nulls(df)
        .groupBy(*map(column, df.columns))
        .agg(count("*").alias("copies"))
    )


class DeduplicationStats(NamedTuple):
    """Row counts before and after deduplication."""

    before: int
    after: int
    removed: int


def summarise_duplicates(counts_df: DataFrame) -> DeduplicationStats:
    """Summarise how many rows :func:`deduplicate_with_counts` removed."""
    before, after = counts_df.agg(coalesce(F.sum("copies"), lit(0)), count("*")).first()
    return DeduplicationStats(before, after, before - after)


def add_content_hash_ids(distinct_df: DataFrame, id_column: str) -> DataFrame:
    """Add unique BIGINT IDs to distinct rows, based on content and independent of partitioning.

    The upper 56 bits come from a hash; the lower 8 bits resolve the rare collisions.
    """
    columns = [column(name) for name in distinct_df.columns]
    hash_prefix = shiftleft(xxhash64(*columns), 8)
    collision_rank = row_number().over(
        Window.partitionBy(hash_prefix).orderBy(*columns)
    )
    return distinct_df.select(
        (hash_prefix + (collision_rank - 1)).alias(id_column), "*"
    )


def _columns_of_type(
    df: DataFrame, dtype: type | tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in exclude
    ]
