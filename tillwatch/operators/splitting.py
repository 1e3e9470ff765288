"""Deterministic samples, splits and folds of exact sizes.

Each row gets a pseudorandom key derived from its id and the seed. Each class is then split at the
keys of known ranks. Only those few cutoffs are searched for; the rows themselves are assigned by
a projection, without being sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.columns import random_bits, random_fraction, sum_columns
from tillwatch.operators.order_statistics import order_statistics

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5

ClassSizes = Mapping[Hashable, int]


def sample_exactly(
    df: DataFrame, size: int, id_col: str, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` distinct rows, or all of them if there are fewer.

    The rows with the smallest random keys are selected, so duplicates don't raise a row's chance.
    A filter at the scan keeps just enough candidates, and only those are shuffled.
    """
    random_key = random_fraction("sample", seed, id_col)
    fraction = 2 * size / max(df.count(), 1)
    while fraction < 1 and df.filter(random_key < fraction).distinct().count() < size:
        fraction *= 4
    return (
        df.filter(random_key < fraction)
        .distinct()
        .orderBy(random_key, id_col)
        .limit(size)
    )


def allocate_holdout_sizes(
    sizes: ClassSizes, fraction: float = TEST_FRACTION
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * n)`` rows across classes by the largest remainder method.

    Ties go to the smaller class label.
    """
    total_rows = sum(sizes.values())
    holdout_size = math.ceil(Fraction(str(fraction)) * total_rows)
    quotas = {
        label: divmod(size * holdout_size, total_rows) for label, size in sizes.items()
    }
    unallocated = holdout_size - sum(base_size for base_size, _ in quotas.values())
    rounded_up = sorted(sizes, key=lambda label: (-quotas[label][1], label))[
        :unallocated
    ]
    return {
        label: base_size + (label in rounded_up)
        for label, (base_size, _) in quotas.items()
    }


def allocate_fold_sizes(sizes: ClassSizes, folds: int) -> dict[Hashable, list[int]]:
    """Allocate rows round-robin, so that fold sizes differ by at most 1 per class and overall."""
    offset, result = 0, {}
    for label in sorted(sizes):
        base_size, remainder = divmod(sizes[label], folds)
        result[label] = [
            base_size + ((fold - offset) % folds < remainder) for fold in range(folds)
        ]
        offset += sizes[label]
    return result


def stratified_split(
    df: DataFrame,
    id_col: Column | str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    salt: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' or 'test') to distinct labelled rows, stratified exactly by class.

    To split a subset again, pass a different ``salt`` so that the two splits are independent.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")

    def get_cutoff_ranks(sizes: ClassSizes) -> dict:
        return {
            label: [size]
            for label, size in allocate_holdout_sizes(sizes, test_fraction).items()
        }

    index = _split_index(df, random_bits(salt, seed, id_col), get_cutoff_ranks)
    return df.withColumn("split", when(index == 0, "test").when(index == 1, "train"))


def stratified_folds(
    df: DataFrame, id_col: Column | str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random, zero-based ``fold`` to distinct labelled rows, stratified by class."""
    if folds < 2:
        raise ValueError("there must be at least two folds")

    def get_cutoff_ranks(sizes: ClassSizes) -> dict:
        return {
            label: list(accumulate(n[:-1]))
            for label, n in allocate_fold_sizes(sizes, folds).items()
        }

    return df.withColumn(
        "fold", _split_index(df, random_bits("fold", seed, id_col), get_cutoff_ranks)
    )


def _split_index(
    df: DataFrame, random_key: Column, get_cutoff_ranks: Callable[[ClassSizes], dict]
) -> Column:
    """Return each row's split index, given the per-class end rank of every split but the last."""
    random_keys = df.select(col("class").alias("group"), random_key.alias("value"))
    index = when(col("class").isNull(), lit(None).cast("int"))
    for label, cutoffs in order_statistics(random_keys, get_cutoff_ranks).items():
        exceeded = [
            lit(1) if cutoff is None else (random_key > cutoff).cast("int")
            for cutoff in cutoffs
        ]
        index = index.when(col("class") == label, sum_columns(exceeded))
    return index
