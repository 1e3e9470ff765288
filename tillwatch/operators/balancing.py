"""Class balancing with class weights or synthetic oversampling (SMOTE, Chawla et al. 2002)."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.errors import InputError
from tillwatch.frames import collect_at_most
from tillwatch.functions.columns import prevent_inlining, random_bits, random_fraction
from tillwatch.operators.neighbours import EXACT, SearchEffort, nearest_neighbours
from tillwatch.operators.scaling import pooled_feature_moments
from tillwatch.operators.splitting import SEED
from tillwatch.operators.windows import running_sums
from tillwatch.runtime import run_concurrently, materialize

log = logging.getLogger(__name__)

NEIGHBOURS = 5

_MAX_CLASSES = 1000
_DRAWS_PER_TASK = 2_000_000
_DRAWS_PER_CHUNK = 16


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count for each non-null class in the data."""
    counts_df = df.filter(col("class").isNotNull()).groupBy("class").count()
    rows = collect_at_most(counts_df, _MAX_CLASSES, "classes")
    return dict(sorted((row["class"], row["count"]) for row in rows))


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return row weights that average 1 and give every class the same total weight."""
    weight = when(col("class").isNull(), lit(None).cast("double"))
    for label, count in class_counts.items():
        weight = weight.when(
            col("class") == label,
            sum(class_counts.values()) / (len(class_counts) * count),
        )
    return weight


def add_class_weights(train_df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the classes."""
    return train_df.withColumn("weight", balanced_weight(count_by_class(train_df)))


def filter_minority_class(train_df: DataFrame) -> DataFrame:
    """Return the minority class rows, choosing the fraud class on a tie."""
    counts = count_by_class(train_df)
    return train_df.filter(
        col("class") == (0 if counts.get(0, 0) < counts.get(1, 0) else 1)
    )


def drop_synthetic_rows(train_df: DataFrame) -> DataFrame:
    """Drop the rows added by oversampling."""
    return train_df.filter(col("row_id").isNotNull())


def example_id(df: DataFrame) -> Column:
    """Return a numeric ID for each example, including synthetic ones."""
    if "draw_no" not in df.columns:
        return col("row_id")
    return coalesce("row_id", xxhash64("class", "draw_no"))


def oversample(
    train_df: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    seed: int = SEED,
    search: SearchEffort = EXACT,
    expand: Callable[[Column], Column] = lambda features: features,
) -> DataFrame:
    """Oversample every class to the size of the majority class using SMOTE.

    Each synthetic row is interpolated by a random fraction (``gap``) between a random row of its
    class (``base_id``) and one of that row's nearest same-class neighbours (``neighbour_id``).
    It has a ``draw_no`` instead of a ``row_id``. The four added columns are null on original rows.

    ``expand`` should map ``features`` to standardised vectors, which are used for both distances
    and output. Joins carry the unexpanded features, regardless of the expanded vector size.
    """
    counts = count_by_class(train_df)
    majority_count = max(counts.values(), default=0)
    if len(counts) < 2 or any(
        count <= num_neighbours for count in counts.values() if count < majority_count
    ):
        raise InputError(
            f"oversampling needs two classes of at least {num_neighbours + 1} rows, but found {counts}"
        )
    log.info(
        "class counts before oversampling %s, after %s",
        counts,
        dict.fromkeys(counts, majority_count),
    )

    original_df = train_df.select("row_id", "class", "features")
    smote_column_types = {
        "draw_no": "bigint",
        "base_id": "bigint",
        "neighbour_id": "bigint",
        "gap": "double",
    }
    expanded_features = expand(col("features"))
    result_df = original_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in smote_column_types.items()}
    )
    result_df = result_df.withColumn("features", expanded_features)
    for label, count in counts.items():
        if count < majority_count:
            class_df = materialize(original_df.filter(col("class") == label))
            pairs_df = _neighbour_pairs(
                class_df.withColumn("features", expanded_features),
                num_neighbours,
                search,
            )
            draws_df = _sample_pairs(
                pairs_df, count * num_neighbours, majority_count - count, label, seed
            )
            gap = random_fraction(f"gap of {label}", seed, "draw_no")
            synthetic_df = _interpolate(
                draws_df, class_df, expand, gap, majority_count - count
            )
            result_df = result_df.unionByName(synthetic_df, allowMissingColumns=True)
    return result_df


def summarise_splits(scaled_df: DataFrame) -> DataFrame:
    """Return class counts before and after oversampling, and pooled feature moments, per split."""
    legit = col("legit_rows")
    frauds = col("fraud_rows")

    def count_after_oversampling(class_count: Column) -> Column:
        is_oversampled = (col("split") == "train") & (class_count > 0)
        return when(is_oversampled, greatest(legit, frauds)).otherwise(class_count)

    counts_df = scaled_df.groupBy("split").agg(
        count_if(col("class") == 0).alias("legit_rows"),
        count_if(col("class") == 1).alias("fraud_rows"),
    )
    return counts_df.join(pooled_feature_moments(scaled_df, "split"), "split").select(
        *counts_df.columns,
        try_divide(frauds, legit + frauds).alias("fraud_rate"),
        count_after_oversampling(legit).alias("legit_after"),
        count_after_oversampling(frauds).alias("fraud_after"),
        F.round("scaled_mean", 4).alias("scaled_mean"),
        F.round("scaled_std", 4).alias("scaled_std"),
    )


def _neighbour_pairs(
    class_df: DataFrame, num_neighbours: int, search: SearchEffort
) -> DataFrame:
    """Return all (row ID, neighbour ID) pairs for one class, numbered from 0."""
    ids_df = class_df.select("row_id", "class")
    neighbours_df, numbered_df = run_concurrently(
        class_df.sparkSession,
        partial(nearest_neighbours, class_df, num_neighbours, search),
        partial(running_sums, ids_df, ["class"], col("row_id"), {"member_no": lit(1)}),
    )
    pair_no = (col("member_no") - 1) * num_neighbours + col("neighbour_rank") - 1
    return neighbours_df.join(numbered_df, "row_id").select(
        pair_no.alias("pair_no"), col("row_id").alias("base_id"), "neighbour_id"
    )


def _sample_pairs(
    pairs_df: DataFrame, pair_count: int, num_draws: int, label: int, seed: int
) -> DataFrame:
    """Sample pairs uniformly with replacement, collecting each pair's ``draws`` in chunks."""
    pair_no = pmod(random_bits(f"pair of {label}", seed, "id"), lit(pair_count))
    chunk_no = expr(f"id div {pair_count * _DRAWS_PER_CHUNK}")
    chunks = pairs_df.sparkSession.range(num_draws).groupBy(
        pair_no.alias("pair_no"), chunk_no
    )
    sampled_df = chunks.agg(collect_list("id").alias("draws")).join(pairs_df, "pair_no")
    return sampled_df.select("base_id", "neighbour_id", "draws")


def _interpolate(
    draws_df: DataFrame,
    class_df: DataFrame,
    expand: Callable[[Column], Column],
    gap: Column,
    num_draws: int,
) -> DataFrame:
    """Interpolate one row per draw, joining and expanding both endpoints only once per chunk.

    Chunks are repartitioned explicitly: Spark can't anticipate the row growth from the explode
    and would use too few tasks.
    """
    bases_df = class_df.withColumnRenamed("row_id", "base_id")
    neighbours_df = class_df.select(
        col("row_id").alias("neighbour_id"), col("features").alias("to")
    )
    parallelism = draws_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_draws / _DRAWS_PER_TASK))
    endpoints = struct(
        expand(col("features")).alias("base"), expand(col("to")).alias("to")
    )
    interpolated = zip_with(
        "ends.base",
        "ends.to",
        lambda base, neighbour: base + col("gap") * (neighbour - base),
    )
    return (
        draws_df.join(neighbours_df, "neighbour_id")
        .join(bases_df, "base_id")
        .repartition(num_partitions, array_min("draws"))
        .withColumn("ends", prevent_inlining(endpoints))
        .withColumn("draw_no", explode("draws"))
        .withColumn("gap", prevent_inlining(gap))
        .select(
            "class",
            "draw_no",
            "base_id",
            "neighbour_id",
            "gap",
            interpolated.alias("features"),
        )
    )
