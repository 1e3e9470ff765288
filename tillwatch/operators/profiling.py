"""Table profiling: shape, data types, missing values, medians and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    explode,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from tillwatch.frames import create_small_df, union_with_label
from tillwatch.functions.columns import (
    array_literal,
    column,
    nan_to_null,
    quote_identifier,
)

# 2^14 entries per sketch: exact up to that many values, with a standard error of 0.8% above it.
_SKETCH_LOG_ENTRIES = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null/NaN count, in a single scan."""
    non_null_counts = array(*[F.count(nan_to_null(field)) for field in df.schema])
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("present"))
    missing = transform("present", lambda count: col("row_count") - count)
    index = col("column_no")
    return counts.select(
        "row_count",
        aggregate(missing, lit(0).cast("bigint"), lambda a, b: a + b).alias(
            "table_missing"
        ),
        posexplode(missing).alias("column_no", "missing_count"),
    ).select(
        array_literal(df.columns, "string")[index].alias("column_name"),
        "column_no",
        array_literal([dtype for _, dtype in df.dtypes], "string")[index].alias(
            "data_type"
        ),
        "row_count",
        "missing_count",
        "table_missing",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the column profiles of several tables, labelled by ``table_name``."""
    return union_with_label(
        {name: column_profile(df) for name, df in tables.items()}, "table_name"
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic result."""
    return df.orderBy([column(name) for name in df.columns]).limit(num_rows)


def approx_medians(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact counts and a median within ``rank_error`` per numeric column, in one scan."""
    values = df.select(
        [nan_to_null(df.schema[name]).cast("double").alias(name) for name in cols]
    )
    long_df = values.unpivot(
        [], [quote_identifier(name) for name in cols], "column_name", "value"
    )
    # Add one null row per column so that an empty table still gets a result for every column.
    null_rows = create_small_df(
        df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    long_df = long_df.unionByName(null_rows.coalesce(1), allowMissingColumns=True)
    return long_df.groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        (count_if(col("value").isNull()) - 1).alias("missing_count"),
        percentile_approx("value", 0.5, round(2 / rank_error)).alias("approx_median"),
    )


def approx_distinct_by_day(
    df: DataFrame, time_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Estimate distinct non-null values per day, and over all days as period 'all'.

    The overall estimate merges the daily sketches, so the input is scanned once. Theta sketches
    are unaffected by row order and duplicates. They ignore empty strings, so values are hashed
    first.
    """
    sketches = [
        theta_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_LOG_ENTRIES
        ).alias(name)
        for name, value in measures.items()
    ]
    daily_sketches = (
        df.filter(col(time_col).isNotNull())
        .groupBy(col(time_col).cast("date").alias("day"))
        .agg(F.count("*").alias("delivered_rows"), *sketches)
    )
    periods = explode(array(col("day").cast("string"), lit("all")))
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_ENTRIES)).alias(name)
        for name in measures
    ]
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(F.sum("delivered_rows").alias("delivered_rows"), *estimates)
    )
