"""Per-document shingle profiles for prefix filtering in a set similarity join.

All documents must use the same token order, rarest first. A fixed-size frequency table ranks the
most frequent tokens without a shuffle. A large corpus has more boilerplate than such a table can
hold, so tokens still frequent in the prefixes are then counted and ranked with joins, which have
no size limit.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
)

from tillwatch.llm.batches import changes, map_texts, sizes_to_offsets, slice_batches
from tillwatch.llm.corpus import KEY_TYPE, store
from tillwatch.llm.token_groups import shingle_sets
from tillwatch.runtime import broadcast_if_small

_TOKEN_COUNT_BATCH_SIZE = 2**22
_FREQUENCY_TABLE_SIZE = 2**24
_MAX_COMMON_TOKENS = _FREQUENCY_TABLE_SIZE // 16
# The join pairs all prefixes that share a token, so a token above this count must not rank as rare.
_CROWD = 64
# Extend each prefix by 3 tokens plus 2% of the set size. Candidates must then share that many
# tokens, which rarely happens by chance.
_SPARE_TOKENS, _SIZE_PER_SPARE_TOKEN = 3, 50
_ROUNDING_TOLERANCE = 1e-3
# Bucket families of frequent text by set size, since narrow size ranges give tight bounds.
_SIZE_BAND = 1.03

_PROFILES_SCHEMA = f"""
    key {KEY_TYPE}, digest binary, size bigint, family bigint, prefix array<bigint>, n_rare bigint
"""


def shingle_profiles(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the ``digest``, ``size``, ``family`` and ``prefix`` of each row's shingle set.

    Similar sets tend to share a family. The prefix holds the set's rarest tokens, regardless of
    their position in the text; similar sets are guaranteed to share some of them. Its first
    ``n_rare`` tokens are not known to be frequent. The result is materialised.
    """
    frequency_table = _build_frequency_table(texts, width)

    def build_profiles(rows: DataFrame) -> DataFrame:
        return map_texts(
            rows,
            _build_batch_profiles,
            _PROFILES_SCHEMA,
            width,
            threshold,
            frequency_table,
        )

    profiles = store(build_profiles(texts), "shingle-profiles")
    hot_tokens = _find_frequent_tokens(
        profiles.select(explode(F.slice("prefix", 1, "n_rare")).alias("token"))
    )
    if hot_tokens.isEmpty():
        return profiles
    # Count over full texts, or the rest of a boilerplate passage would fill the freed prefix slots.
    boilerplate = _find_frequent_tokens(
        _explode_tokens(_filter_by_prefix_tokens(texts, profiles, hot_tokens), width)
    )
    # Frequency levels only increase, so prefixes without a boilerplate token do not change.
    affected = store(
        _filter_by_prefix_tokens(texts, profiles, boilerplate), "texts-with-boilerplate"
    )
    tokens_by_key = (
        _explode_tokens(affected, width).join(boilerplate, "token").groupBy("key")
    )
    token_levels = tokens_by_key.agg(
        collect_set(struct("token", "level")).alias("counted")
    )
    updated_profiles = build_profiles(affected.join(token_levels, "key"))
    return store(
        profiles.join(affected, "key", "left_anti").union(updated_profiles),
        "shingle-profiles",
    )


def min_prefix_overlap(
    sizes: tuple[Column, Column],
    other_sizes: tuple[Column, Column],
    threshold: Fraction,
) -> Column:
    """Return the minimum prefix overlap of two similar sets, given the size range of each.

    Sets of x and y tokens must share at least t (x + y) / (1 + t) tokens. The set whose prefix
    ends first has a suffix of only t x tokens minus the prefix extension, so any remaining
    overlap lies in both prefixes.
    """
    (low, high), (other_low, other_high), t = sizes, other_sizes, float(threshold)
    min_size = least(low, other_low)
    extra_overlap = t / (1 + t) * least(low - t * other_high, other_low - t * high)
    extension = _SPARE_TOKENS + floor(min_size / _SIZE_PER_SPARE_TOKEN)
    required_overlap = extension + greatest(
        floor(extra_overlap - _ROUNDING_TOLERANCE), lit(0)
    )
    return least(required_overlap, ceil(t * min_size - _ROUNDING_TOLERANCE))


def _build_frequency_table(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table of log2 counts for the most frequent tokens, indexed by hash.

    All texts are scanned, but a task only emits tokens that it saw at least three times.
    """

    def count_repeated_tokens(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(token_arrays)
        tokens.sort()
        repeated = tokens[2:][tokens[2:] == tokens[:-2]]
        run_starts = np.flatnonzero(changes(repeated))
        counts = np.diff(run_starts, append=len(repeated)) + 2
        return pa.record_batch({"token": repeated[run_starts], "count": counts})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for rows in slice_batches(batches):
            buffer.append(np.concatenate(shingle_sets(rows["text"], width)))
            if sum(map(len, buffer)) >= _TOKEN_COUNT_BATCH_SIZE:
                yield count_repeated_tokens(buffer)
                buffer = []
        if buffer:
            yield count_repeated_tokens(buffer)

    counts = (
        texts.select("text")
        .mapInArrow(count_partition, "token bigint, count bigint")
        .groupBy("token")
    )
    levels = store(counts.agg(_frequency_level(F.sum("count"))), "common")
    level_sizes = dict(levels.groupBy("level").count().collect())
    retained_levels = [
        level
        for level in level_sizes
        if sum(size for other, size in level_sizes.items() if other >= level)
        <= _MAX_COMMON_TOKENS
    ]
    frequent = levels.filter(col("level").isin(retained_levels)).toArrow()
    table = np.zeros(_FREQUENCY_TABLE_SIZE, np.int8)
    np.maximum.at(
        table, frequent["token"].to_numpy() % len(table), frequent["level"].to_numpy()
    )
    return table


def _frequency_level(count: Column) -> Column:
    return log2(count).cast("tinyint").alias("level")


def _find_frequent_tokens(tokens: DataFrame) -> DataFrame:
    """Return each ``token`` that occurs more than ``_CROWD`` times, with its ``level``."""
    frequent = tokens.groupBy("token").count().filter(col("count") > _CROWD)
    return store(
        frequent.select("token", _frequency_level(col("count"))), "crowded-tokens"
    )


def _filter_by_prefix_tokens(
    texts: DataFrame, profiles: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return the texts whose prefix contains any of ``tokens``."""
    prefix_tokens = profiles.select("key", explode("prefix").alias("token"))
    matched = prefix_tokens.join(broadcast_if_small(tokens), "token", "left_semi")
    keys = store(matched.select("key").distinct(), "token-holders")
    return texts.join(broadcast_if_small(keys), "key", "left_semi")


def _explode_tokens(texts: DataFrame, width: int) -> DataFrame:
    """Return one (``key``, ``token``) row per distinct shingle of each text."""

    def shingle_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        token_sets = _to_arrow_lists(shingle_sets(rows["text"], width))
        return pa.record_batch({"key": rows["key"], "tokens": token_sets})

    token_sets = map_texts(
        texts, shingle_batch, f"key {KEY_TYPE}, tokens array<bigint>"
    )
    return token_sets.select("key", explode("tokens").alias("token"))


def _to_arrow_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets(list(map(len, arrays))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _lookup_frequency_levels(
    rows: pa.RecordBatch, token_sets: list[np.ndarray], commonness: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each set's frequency levels: the maximum of the table and any ``counted`` entries."""
    for row, tokens in enumerate(token_sets):
        levels = commonness[tokens & (len(commonness) - 1)]
        if "counted" in rows.schema.names:
            counted_tokens, counted_levels = (
                field.to_numpy() for field in rows["counted"][row].values.flatten()
            )
            np.maximum.at(
                levels, np.searchsorted(tokens, counted_tokens), counted_levels
            )
        yield levels


def _build_batch_profiles(
    rows: pa.RecordBatch, width: int, threshold: Fraction, commonness: np.ndarray
) -> pa.RecordBatch:
    token_sets = shingle_sets(rows["text"], width)
    prefixes, rare_counts, families = [], [], []
    for tokens, levels in zip(
        token_sets, _lookup_frequency_levels(rows, token_sets, commonness)
    ):
        size = len(tokens)
        order = levels.argsort(kind="stable")
        extension = _SPARE_TOKENS + size // _SIZE_PER_SPARE_TOKEN
        prefix_indices = order[: size - math.ceil(threshold * size) + extension]
        prefixes.append(tokens[prefix_indices])
        rare_counts.append(np.count_nonzero(levels[prefix_indices] == 0))
        # Median-frequency tokens represent the main content rather than edits or boilerplate.
        median_level = levels[order[size // 2]] if size else 0
        size_band = int(math.log(size, _SIZE_BAND)) if median_level else 0
        families.append(
            tokens[np.argmax(levels == median_level)] ^ size_band if size else 0
        )
    return pa.record_batch(
        {
            "key": rows["key"],
            "digest": [
                hashlib.blake2b(tokens, digest_size=16).digest()
                for tokens in token_sets
            ],
            "size": list(map(len, token_sets)),
            "family": np.array(families),
            "prefix": _to_arrow_lists(prefixes),
            "n_rare": np.array(rare_counts, np.int64),
        }
    )
