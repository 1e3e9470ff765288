"""Detect benchmark contamination in a corpus using Wu-Manber n-gram search.

The benchmark's pattern tables are broadcast, so the corpus texts are never shuffled. A benchmark
too large for a single broadcast is split into parts, with one pass over the corpus per part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillwatch.errors import InputError
from tillwatch.frames import union_all
from tillwatch.functions.arrow import to_list_array
from tillwatch.llm.batches import (
    filter_texts,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)
from tillwatch.llm.corpus import KEY_TYPE, select_keyed_texts, store
from tillwatch.llm.words import ALPHANUMERIC, TokenizedTexts
from tillwatch.llm.wu_manber import PatternTable
from tillwatch.runtime import materialize

WINDOW = 10
PART_BYTES = 2**24

_HITS_SCHEMA = (
    f"key {KEY_TYPE}, n_words bigint, hit_words array<bigint>, item_ids array<string>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per document with ``key``, ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    The search patterns are all n-grams of ``ngram_size`` words in the ``text`` of ``benchmark``;
    shorter items are matched in full. ``hit_words`` holds the zero-based positions of all matched
    words, and ``item_ids`` each matched ``item_id`` as a string; both are sorted. An item without
    words matches nothing, and one with a null id counts towards ``hit_words`` but not ``item_ids``.
    """

    def merge_arrays(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)

    def search_part(indexes: list[_NgramIndex], item_ids: pa.Array) -> DataFrame:
        part_hits = map_texts(
            select_keyed_texts(docs),
            _find_batch_overlaps,
            _HITS_SCHEMA,
            indexes,
            item_ids,
        )
        return store(
            part_hits.withColumn("item_ids", array_compact("item_ids")),
            "benchmark-hits",
        )

    hits = union_all(
        search_part(*part)
        for part in _iter_benchmark_indexes(benchmark, ngram_size, part_bytes)
    )
    return hits.groupBy("key", "n_words").agg(
        merge_arrays("hit_words"), merge_arrays("item_ids")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_overlaps` finds no match."""
    for part, (indexes, _) in enumerate(
        _iter_benchmark_indexes(benchmark, ngram_size, part_bytes)
    ):
        # Materialise between passes, or a task would hold every part in memory at once.
        docs = filter_texts(
            materialize(docs) if part else docs, _uncontaminated_mask, indexes
        )
    return docs


@dataclass(frozen=True)
class _NgramIndex:
    """Distinct n-grams of one length; n-gram ``i`` occurs in ``items[bounds[i]:bounds[i + 1]]``."""

    table: PatternTable
    items: np.ndarray
    bounds: np.ndarray


def _iter_benchmark_indexes(
    benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> Iterator[tuple[list[_NgramIndex], pa.Array]]:
    """Yield the n-gram indexes and item ids for each part of the benchmark."""
    if ngram_size < 1:
        raise InputError("a window has at least one word")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = store(items.distinct(), "benchmark")
    size_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_parts = math.ceil((size_bytes or 1) / part_bytes)
    for part in range(n_parts):
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        ).toArrow()
        yield _build_ngram_indexes(
            part_items["text"].combine_chunks(), ngram_size
        ), part_items["item_id"].combine_chunks()


def _build_ngram_indexes(texts: pa.Array, ngram_size: int) -> list[_NgramIndex]:
    words = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
    word_ids = (
        words.spellings(np.arange(len(words))).dictionary_encode().indices.to_numpy()
    )
    lengths = np.minimum(words.counts, ngram_size)
    indexes = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
        starts = ranges(words.bounds[:-1], ngram_counts)
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        _, first_seen, ngram_ids = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        table = PatternTable.build(words, starts[first_seen], length)
        item_indices = sizes_to_parent_indices(ngram_counts)[np.argsort(ngram_ids)]
        indexes.append(
            _NgramIndex(table, item_indices, sizes_to_offsets(np.bincount(ngram_ids)))
        )
    return indexes


def _uncontaminated_mask(texts: pa.Array, indexed: list[_NgramIndex]) -> np.ndarray:
    words = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    is_clean = np.ones(len(texts), bool)
    for index in indexed:
        starts, _ = index.table.search(words, hashes)
        is_clean[words.text_of(starts)] = False
    return is_clean


def _find_batch_overlaps(
    rows: pa.RecordBatch, indexed: list[_NgramIndex], item_ids: pa.Array
) -> pa.RecordBatch:
    words = TokenizedTexts.of(rows["text"], ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    is_hit = np.zeros(len(words), bool)
    matches = [np.empty((2, 0), np.int64)]
    for index in indexed:
        starts, ngram_ids = index.table.search(words, hashes)
        for offset in range(index.table.length):
            is_hit[starts + offset] = True
        row_indices, ngram_ids = np.unique([words.text_of(starts), ngram_ids], axis=1)
        item_counts = index.bounds[ngram_ids + 1] - index.bounds[ngram_ids]
        item_indices = index.items[ranges(index.bounds[ngram_ids], item_counts)]
        matches.append(np.array([np.repeat(row_indices, item_counts), item_indices]))
    row_indices, item_indices = np.unique(np.hstack(matches), axis=1)
    hits = np.flatnonzero(is_hit)
    hit_rows = words.text_of(hits)
    return pa.record_batch(
        {
            "key": rows["key"],
            "n_words": words.counts,
            "hit_words": to_list_array(
                hit_rows, pa.array(hits - words.bounds[hit_rows]), rows.num_rows
            ),
            "item_ids": to_list_array(
                row_indices, item_ids.take(item_indices), rows.num_rows
            ),
        }
    )
