"""Build groups of shingle sets from their texts and verify candidate group pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, explode, nullif, struct

from tillwatch.llm.batches import sizes_to_offsets, slice_batches
from tillwatch.llm.corpus import store
from tillwatch.llm.token_groups import TokenGroup, roots, shingle_sets
from tillwatch.runtime import broadcast_if_small

_GROUPS_SCHEMA = """
    group bigint, digests array<binary>, copies array<bigint>,
    sizes binary, union binary, bits binary
"""
_EDGES_SCHEMA = "digest binary, root binary, links bigint"


def open_pairs(
    texts: DataFrame,
    members: DataFrame,
    pairs: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Compare the shingle sets of each pair of groups ``one`` and ``other``, which may be equal.

    ``members`` holds the ``group``, ``digest``, ``copies`` and one document ``key`` for each set.
    For each set matched within a pair, the materialised result holds its ``digest``, a reachable
    ``root`` and ``links``, the number of matching documents. Individual matches are never emitted.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if edges := [
                row
                for pair in zip(*batch.columns)
                for row in _compare_groups(*pair, threshold)
            ]:
                yield pa.record_batch(
                    dict(zip(("digest", "root", "links"), zip(*edges)))
                )

    pairs = store(pairs, "group-pairs")
    groups = store(_build_groups(texts, members, pairs, width), "token-groups")
    group_structs = groups.select("group", struct(*groups.columns[1:]))
    joined = (
        pairs.withColumn("other", nullif("other", "one"))
        .join(group_structs.toDF("other", "right"), "other", "left")
        .join(group_structs.toDF("one", "left"), "one")
    )
    return store(
        joined.select("left", "right").mapInArrow(compare_partition, _EDGES_SCHEMA),
        "set-links",
    )


def _build_groups(
    texts: DataFrame, members: DataFrame, pairs: DataFrame, width: int
) -> DataFrame:
    """Build a :class:`TokenGroup` for each paired group, with its sets' digests and copy counts."""

    def build_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = batch["members"].value_lengths().to_numpy()
            member_rows = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            sets = (
                s
                for rows in slice_batches([member_rows])
                for s in shingle_sets(rows["text"], width)
            )
            groups = [TokenGroup.of(list(islice(sets, count))) for count in counts]
            nest_by_group = partial(
                pa.ListArray.from_arrays, sizes_to_offsets(counts).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "digests": nest_by_group(member_rows["digest"]),
                    "copies": nest_by_group(member_rows["copies"]),
                    "sizes": [group.sizes.tobytes() for group in groups],
                    "union": [group.union.tobytes() for group in groups],
                    "bits": [group.bits.tobytes() for group in groups],
                }
            )

    group_ids = pairs.select(explode(array("one", "other")).alias("group")).distinct()
    candidates = members.join(group_ids, "group", "left_semi").select(
        "key", "group", "digest", "copies"
    )
    candidates = texts.join(
        broadcast_if_small(store(candidates, "group-members")), "key"
    )
    grouped = candidates.groupBy("group").agg(
        collect_set(struct("digest", "copies", "text"))
    )
    return grouped.toDF("group", "members").mapInArrow(build_partition, _GROUPS_SCHEMA)


def _compare_groups(
    left: pa.StructScalar, right: pa.StructScalar, threshold: Fraction
) -> Iterator[tuple]:
    left_group = _deserialise_group(left)
    adjacency = left_group.links(
        _deserialise_group(right) if right.is_valid else left_group, threshold
    )
    if not adjacency.any():
        return
    if right.is_valid:
        sides = zip(
            (left, right), (right, left), (adjacency, adjacency.T), roots(adjacency)
        )
    else:
        sides = [
            (
                left,
                left,
                adjacency,
                roots(adjacency | np.eye(len(adjacency), dtype=bool))[0],
            )
        ]
    root_digests = left["digests"].as_py()
    for source, target, matrix, source_roots in sides:
        digests = source["digests"].as_py()
        counts = matrix @ target["copies"].values.to_numpy()
        for member in np.flatnonzero(counts):
            yield digests[member], root_digests[source_roots[member]], counts[member]


def _deserialise_group(record: pa.StructScalar) -> TokenGroup:
    sizes, union = (
        np.frombuffer(record[f].as_buffer(), np.int64) for f in ("sizes", "union")
    )
    bits = np.frombuffer(record["bits"].as_buffer(), np.uint8).reshape(len(union), -1)
    return TokenGroup(sizes, union, bits)
