"""Read and write Parquet tables.

Each output is a named table under an output directory. A rerun overwrites those tables and leaves
the rest of the directory untouched.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import InputError
from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.runtime import run_concurrently
from tillwatch.sources import files, schemas

log = logging.getLogger(__name__)

# Feature names and statistics are sent to every task, so the feature count is capped.
MAX_FEATURES = 2**24


def read_table(
    spark: SparkSession, path: str, schema: schemas.Schema | None = None
) -> DataFrame:
    """Read a Parquet table, conforming it to ``schema`` if one is given."""
    if not files.exists(spark, path):
        raise InputError(f"there is no table at {path}")
    df = spark.read.parquet(str(path))
    return df if schema is None else schemas.conform_to_schema(df, schema, str(path))


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``folder/name`` and return a DataFrame over the written files."""
    path = files.join(folder, name)
    df.write.mode("overwrite").parquet(
        path, partitionBy=partition_by, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently and return DataFrames over the written files, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def deduplicate_column_names(
    names: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Make column names unique, ignoring case, by appending the column index on a collision."""
    unique_names = []
    seen = {name.upper().casefold() for name in ("", *reserved)}
    for index, name in enumerate(names):
        while name.upper().casefold() in seen:
            name = f"{name}_{index}"
        unique_names.append(name)
        seen.add(name.upper().casefold())
    return unique_names


def build_feature_names_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a table of feature names and their indices in the feature vector."""
    rows = [(name, index) for index, name in enumerate(names)]
    return create_small_df(spark, rows, schemas.to_ddl(schemas.FEATURE_NAMES)).coalesce(
        1
    )


def read_feature_names(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the stored feature names in feature vector order."""
    df = read_table(spark, path, schemas.FEATURE_NAMES)
    rows = sorted(
        collect_at_most(df, MAX_FEATURES, "features"), key=lambda r: r["feature_no"]
    )
    if [row["feature_no"] for row in rows] != list(range(len(rows))):
        raise InputError(f"feature_no in {path} must run from 0 without gaps")
    return tuple(row["feature"] for row in rows)


def log_table(title: str, report: DataFrame, max_rows: int = 50) -> None:
    """Log the first ``max_rows`` rows of a small, materialized report."""
    if log.isEnabledFor(logging.INFO):
        preview = report.limit(max_rows).toArrow().to_pandas(integer_object_nulls=True)
        log.info("%s\n%s", title, preview.to_string(index=False))
