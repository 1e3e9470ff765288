"""General column helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    isnan,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier so it can contain dots, commas or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quote_identifier(name))


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal from a single JSON string that the optimiser constant-folds."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return when(~isnan(value), value)
    return value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(add, columns, lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def explode_rows(*rows: dict[str, Any]) -> Column:
    """Explode a row into several, each given as a mapping of names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it isn't inlined into filters or lambdas."""
    return explode(array(expr))


def random_bits(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the salt, seed and key columns to a uniform pseudorandom 64-bit value.

    Unlike ``rand``, the result is deterministic across partitionings and task retries. For a
    single BIGINT key the hash is a bijection, so distinct keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_fraction(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1), derived from :func:`random_bits`."""
    return shiftrightunsigned(random_bits(salt, seed, *key_cols), 11) / float(2**53)
