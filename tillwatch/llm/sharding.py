"""Partition a corpus into byte-balanced shards of similar documents using a k-d tree on metadata.

All nodes of a level are split together, each along its widest dimension at the exact byte-weighted
median. Medians are found by iteratively refining histograms, so rows are not shuffled or sorted
while the tree is built. Ties are broken by a hash, so a hot source can be split across shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    lit,
    min_by,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillwatch.errors import InputError
from tillwatch.functions.columns import column, random_bits, random_fraction
from tillwatch.llm.corpus import document_key, temp_column_name, store, text_or_empty
from tillwatch.runtime import broadcast_if_small, materialize
from tillwatch.sources import files

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_SHARD_BYTES = 2**30
# Limits the size of the broadcast tables, which have one row per node.
MAX_SHARDS = 2**21

_CELL_BITS = 22
_TIEBREAK_BITS = 40
_NUM_BINS = 4096
_NODES_PER_TASK = 256
_ROWS_PER_SEGMENT = 100_000
# Identical texts are co-located unless their total size exceeds both the largest text and this
# fraction of a shard.
_MAX_GROUP_FRACTION = 0.01


def compute_placement(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_SHARD_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Return one row per document with ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus 1; null text counts as empty. The tree has exactly
    ``shards`` leaves if given, otherwise enough for about ``target_bytes`` each. Some shards stay
    empty if there are too few documents. ``slot`` is a document's zero-based position in its shard,
    in a deterministic pseudorandom order. Duplicate rows are assigned only once.

    Numeric ``dimensions`` keep their order, with null, NaN and infinities lowest. Other dimensions
    are categorical, with null as its own category. Widths are normalized to the corpus's range,
    and the first dimension is split when several are equally wide.
    """
    points = store(_build_points(docs, dimensions), "shard-points")
    axes = range(len(dimensions))
    corpus_stats = points.agg(
        count("*").alias("documents"),
        coalesce(F.sum("size"), lit(0)).alias("bytes"),
        coalesce(F.max("size"), lit(0)).alias("largest"),
        array(*[F.min(col("point")[axis]) for axis in axes]).alias("lows"),
        array(*[F.max(col("point")[axis]) for axis in axes]).alias("highs"),
    ).first()
    if shards is None:
        shards = max(1, math.ceil(corpus_stats["bytes"] / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise InputError(f"there must be 1 to {MAX_SHARDS:,} shards, not {shards:,}")

    df = _init_root_node(points, corpus_stats, shards)
    for level in range((shards - 1).bit_length()):
        df = _split_nodes(
            store(df, "shard-level"), axes, math.ceil(2**level / _NODES_PER_TASK)
        )
    num_segments = (
        max(_NUM_BINS, corpus_stats["documents"] // _ROWS_PER_SEGMENT) // shards
    )
    return _assign_slots(df.select("key", "size", "text_crc32", "shard"), num_segments)


def with_shards(docs: DataFrame, placement: DataFrame) -> DataFrame:
    """Deduplicate documents and add their ``shard`` and ``slot`` from :func:`compute_placement`."""
    join_key = temp_column_name()
    keyed = (
        docs.withColumn(join_key, document_key(docs))
        .drop("shard", "slot")
        .dropDuplicates([join_key])
    )
    return keyed.join(
        placement.select(col("key").alias(join_key), "shard", "slot"), join_key
    ).drop(join_key)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the ``shards`` table, partitioned by shard and sorted by slot across its files."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.mode("overwrite").partitionBy("shard").parquet(
        files.join(output_dir, "shards")
    )


def _build_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    if not dimensions or set(dimensions) - set(docs.columns):
        raise InputError(
            f"dimensions must be among {docs.columns}, but are {list(dimensions)}"
        )

    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return random_fraction("category", 0, column(name))
        value = column(name).cast("double")
        return when(F.abs(value) < math.inf, value)

    text = text_or_empty()
    points = docs.select(
        document_key(docs).alias("key"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("group"),
        array(*map(to_coordinate, dimensions)).alias("point"),
    )
    return points.groupBy("key", "size", "text_crc32", "group").agg(
        F.min("point").alias("point")
    )


def _init_root_node(points: DataFrame, corpus_stats: Row, shards: int) -> DataFrame:
    """Quantize points to an integer grid and assign them all to the root node.

    A node is identified by its first ``shard`` and spans ``leaves`` shards.
    """
    groups = points.groupBy("group").agg(
        count("*").alias("copies"),
        F.sum("size").alias("group_size"),
        min_by("point", "key").alias("group_point"),
    )
    duplicate_groups = broadcast_if_small(
        store(groups.filter("copies > 1"), "shard-groups")
    )
    max_group_bytes = max(
        corpus_stats["largest"], _MAX_GROUP_FRACTION * corpus_stats["bytes"] / shards
    )
    tiebreaker = when(col("group_size") > max_group_bytes, xxhash64("key")).otherwise(
        col("group")
    )

    def quantize(axis: int) -> Column:
        low = corpus_stats["lows"][axis] or 0.0
        high = corpus_stats["highs"][axis] or 0.0
        value = coalesce("group_point", "point")[axis]
        normalized = try_divide(value / 2 - low / 2, lit(high / 2 - low / 2))
        return coalesce(floor(normalized * (2**_CELL_BITS - 1)), lit(0))

    return points.join(duplicate_groups, "group", "left").select(
        "key",
        "size",
        "text_crc32",
        array(*map(quantize, range(len(corpus_stats["lows"])))).alias("cells"),
        shiftrightunsigned(tiebreaker, 64 - _TIEBREAK_BITS).alias("tie"),
        lit(0).alias("shard"),
        lit(shards).alias("leaves"),
    )


def _split_nodes(df: DataFrame, axes: range, num_partitions: int) -> DataFrame:
    """Split every node with more than one leaf, assigning its rows to its two children."""
    left_leaves = shiftright("leaves", 1)
    cells = [col("cells")[axis] for axis in axes]
    extents = [
        struct(F.min(c) - F.max(c), lit(axis), F.min(c), F.max(c)).cast(
            "struct<order: bigint, axis: int, low: bigint, high: bigint>"
        )
        for axis, c in enumerate(cells)
    ]
    by_node = df.filter("leaves > 1").groupBy("shard", "leaves")
    nodes = by_node.agg(
        F.sum("size").alias("size"), array_min(array(*extents)).alias("widest")
    )
    nodes = nodes.select(
        "shard",
        "widest.axis",
        shiftleft("widest.low", _TIEBREAK_BITS).alias("low"),
        (shiftleft(col("widest.high") + 1, _TIEBREAK_BITS) - 1).alias("high"),
        ceil(col("size") * (left_leaves / col("leaves"))).alias("goal"),
    )
    nodes = materialize(nodes.coalesce(num_partitions))

    rank = shiftleft(get("cells", col("axis")), _TIEBREAK_BITS) + col("tie")
    ranked = df.join(broadcast(nodes.select("shard", "axis")), "shard", "left")
    ranked = ranked.withColumn("rank", rank)
    split_points = _weighted_medians(ranked, nodes.drop("axis"), num_partitions)
    is_right = col("rank") > col("cut")
    right_leaves = col("leaves") - left_leaves
    child_cols = {
        "shard": col("shard") + when(is_right, left_leaves).otherwise(0),
        "leaves": when(is_right, right_leaves)
        .when(~is_right, left_leaves)
        .otherwise(1),
    }
    reassigned = ranked.join(broadcast(split_points), "shard", "left").withColumns(
        child_cols
    )
    return reassigned.select(df.columns)


def _weighted_medians(
    ranked: DataFrame, search_ranges: DataFrame, num_partitions: int
) -> DataFrame:
    """Find each node's ``cut``, the rank at which cumulative size is closest to ``goal`` bytes."""
    bin_index = expr(f"(rank - low) div ((high - low) div {_NUM_BINS} + 1)")
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("low")
    ) - col("size")
    while True:
        bounds = broadcast(search_ranges.select("shard", "low", "high", "goal"))
        candidates = ranked.join(bounds, "shard").filter("rank between low and high")
        bins = candidates.groupBy("shard", "goal", bin_index).agg(
            F.min("rank").alias("low"),
            F.max("rank").alias("high"),
            F.sum("size").alias("size"),
        )
        bins = bins.select(
            "shard",
            "low",
            "high",
            "size",
            (col("goal") - preceding_bytes).alias("goal"),
        )
        search_ranges = materialize(
            bins.filter("goal between 1 and size").coalesce(num_partitions)
        )
        if search_ranges.filter("low < high").isEmpty():
            goes_right = (2 * col("goal") < col("size")).cast("int")
            return search_ranges.select("shard", (col("low") - goes_right).alias("cut"))


def _assign_slots(df: DataFrame, num_segments: int) -> DataFrame:
    """Number rows by hash within each shard segment, offset by the preceding segments' row counts."""
    slot_hash = random_bits("slot", 0, "key")
    df = df.withColumn(
        "segment", shiftright(slot_hash, 64 - max(1, num_segments.bit_length()))
    )
    segment_counts = df.groupBy("shard", "segment").count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - col("count")
    offsets = segment_counts.select("shard", "segment", preceding_rows.alias("offset"))
    row_number = F.row_number().over(
        Window.partitionBy("shard", "segment").orderBy(slot_hash, "key")
    )
    return df.join(offsets, ["shard", "segment"]).select(
        "key",
        "size",
        "text_crc32",
        "shard",
        (col("offset") + row_number - 1).alias("slot"),
    )
