"""Helpers for creating and collecting small DataFrames and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.errors import InputError


def collect_at_most(
    df: DataFrame, max_rows: int, description: str
) -> list[dict[str, Any]]:
    """Collect rows to the driver, raising instead of truncating if they exceed ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise InputError(f"more than {max_rows:,} {description}")
    return table.to_pylist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs: Mapping[Any, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union the given columns (default: all), prepending each DataFrame's key as ``label_col``."""
    return union_all(
        df.select(lit(key).alias(label_col), *(columns or ["*"]))
        for key, df in dfs.items()
    )
