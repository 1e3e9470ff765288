"""Substring deduplication based on recompression.

Shuffling every window would move many times the size of the corpus. Instead, each window selects
an anchor from its interior symbols, and adjacent windows with the same anchor form a span.
Identical windows have identical anchors, which gives four cases:

* A span whose anchor occurs once is unique and needs no further processing.
* A span identical to an earlier one is entirely a duplicate.
* If all spans of an anchor are identical, the first one is the original.
* Only the remaining spans, mostly at the edges of duplicates, are verified window by window.

Every step is either an aggregation with a map-side combine or a join that adaptive query execution
can split, so even a passage shared by a third of the corpus causes no task skew. Equality is
determined by 128 hash bits.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    struct,
    when,
)

from tillwatch.errors import InputError
from tillwatch.functions.arrow import to_list_array
from tillwatch.llm.batches import (
    changes,
    range_mask,
    map_texts,
    mix_hash64,
    ranges,
    unnest,
)
from tillwatch.llm.corpus import KEY_TYPE, select_keyed_texts, store
from tillwatch.llm.recompression import Symbols
from tillwatch.llm.words import RollingHash, TokenizedTexts

WINDOW = 20

_SPANS_SCHEMA = f"anchor bigint, content bigint, key {KEY_TYPE}, start int, windows int"
_WINDOWS_SCHEMA = f"head bigint, tail bigint, key {KEY_TYPE}, start int"
_RESULT_SCHEMA = f"""
    key {KEY_TYPE}, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>
"""
# Sentinel anchor for windows that contain no complete context, such as a long run of one word.
_NO_ANCHOR = 0


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if its document has a smaller key, or if it starts earlier in the same
    document. Windows are matched against the original input, without normalising words. Each
    output row has the ``key``, the remaining ``text``, ``n_words``, ``n_removed`` and the
    ``removed`` spans as word offsets. Whitespace after a removed word is removed too. Null texts
    stay null, and duplicate rows get the same result.
    """
    if window < 1:
        raise InputError("a window has at least one word")
    texts = select_keyed_texts(docs)
    spans = store(map_texts(texts, _extract_spans, _SPANS_SCHEMA, window), "stretches")
    candidates = store(
        _group_candidate_spans(_filter_shared_anchors(spans)), "stretch-marks"
    )

    unresolved = candidates.filter(size("doubtful") > 0).select("key", "doubtful")
    windows = map_texts(
        texts.join(unresolved, "key"), _hash_unresolved_windows, _WINDOWS_SCHEMA, window
    )
    first_occurrences = windows.groupBy("head", "tail").agg(
        F.min(struct("key", "start")).alias("first")
    )
    original_starts = first_occurrences.groupBy("first.key").agg(
        collect_list("first.start").alias("cleared")
    )

    annotated = texts.join(candidates.drop("doubtful"), "key", "left").join(
        original_starts, "key", "left"
    )
    return map_texts(annotated, _remove_duplicate_spans, _RESULT_SCHEMA, window)


def _filter_shared_anchors(spans: DataFrame) -> DataFrame:
    """Keep spans with a shared or missing anchor; ``alike`` flags anchors whose spans all match."""
    anchor_stats = spans.groupBy("anchor").agg(
        count("*").alias("uses"), (F.min("content") == F.max("content")).alias("same")
    )
    has_anchor = col("anchor") != _NO_ANCHOR
    shared = anchor_stats.filter((col("uses") > 1) | ~has_anchor)
    shared = store(
        shared.select("anchor", (col("same") & has_anchor).alias("alike")), "anchors"
    )
    return store(spans.join(shared, "anchor"), "shared-stretches")


def _group_candidate_spans(shared_spans: DataFrame) -> DataFrame:
    """Collect the candidate duplicate spans of each document.

    ``suspect`` lists all candidates. Of these, ``new`` spans are confirmed originals and
    ``doubtful`` spans need window-level verification.
    """
    position = struct("key", "start", "windows")
    first_occurrences = shared_spans.groupBy("anchor", "content", "alike").agg(
        F.min(position).alias("place")
    )
    labelled = first_occurrences.select(
        "place.*", when(col("alike"), "new").otherwise("doubtful")
    )
    labelled = shared_spans.select(
        "key", "start", "windows", lit("suspect").alias("kind")
    ).union(labelled)
    return labelled.groupBy("key").agg(
        *[
            collect_set(when(col("kind") == kind, struct("start", "windows"))).alias(
                kind
            )
            for kind in ("suspect", "new", "doubtful")
        ]
    )


def _extract_spans(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(rows["text"])
    hashes = words.hashes()
    rolling_hash = RollingHash(hashes)
    symbols = Symbols.parse(hashes, window)
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    anchors = symbols.anchors(starts, window)
    run_starts = np.flatnonzero(
        changes(anchors) | changes(starts - np.arange(len(starts)))
    )
    window_counts = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    anchors = anchors[run_starts]

    # Hash each symbol with its context, since a short symbol alone often recurs by chance.
    anchor_hashes = np.full(len(anchors), _NO_ANCHOR, np.uint64)
    valid_anchors = anchors[anchors >= 0]
    context_hashes = rolling_hash.between(
        symbols.lows[valid_anchors], symbols.highs[valid_anchors]
    )
    anchor_hashes[anchors >= 0] = mix_hash64(
        symbols.names[valid_anchors] + context_hashes
    )
    content_hashes = rolling_hash.between(starts, starts + window_counts + window - 1)
    hash_columns = {
        "anchor": anchor_hashes.view(np.int64),
        "content": content_hashes.view(np.int64),
    }
    positions = _position_columns(rows, words, starts)
    return pa.record_batch(
        {**hash_columns, **positions, "windows": window_counts.astype(np.int32)}
    )


def _hash_unresolved_windows(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(rows["text"])
    rolling_hash = RollingHash(words.hashes())
    starts = np.flatnonzero(_window_start_mask(rows["doubtful"], words))
    midpoints = starts + window // 2
    head = rolling_hash.between(starts, midpoints)
    tail = rolling_hash.between(midpoints, starts + window)
    hash_columns = {"head": head.view(np.int64), "tail": tail.view(np.int64)}
    return pa.record_batch({**hash_columns, **_position_columns(rows, words, starts)})


def _remove_duplicate_spans(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(rows["text"])
    is_duplicate = _window_start_mask(rows["suspect"], words) & ~_window_start_mask(
        rows["new"], words
    )
    row_indices, original_starts = unnest(rows["cleared"])
    is_duplicate[words.bounds[row_indices] + original_starts.to_numpy()] = False

    starts = np.flatnonzero(is_duplicate)
    row_indices = words.text_of(starts)
    is_span_start = changes(row_indices) | (np.diff(starts, prepend=0) > window)
    row_indices = row_indices[is_span_start]
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    row_offsets = words.bounds[row_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts - row_offsets, span_ends - row_offsets], ["start", "end"]
    )

    text_ends = words.text_starts[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[row_indices]
    )
    removed_bounds = (
        np.column_stack([words.starts[span_starts], byte_ends]).ravel().tolist()
    )
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    for first, stop in pairwise(
        [*np.flatnonzero(changes(row_indices)).tolist(), len(row_indices)]
    ):
        row = row_indices[first]
        retained_bounds = [
            words.text_starts[row],
            *removed_bounds[2 * first : 2 * stop],
            text_ends[row],
        ]
        texts[row] = b"".join(
            words.data[a:b] for a, b in zip(retained_bounds[::2], retained_bounds[1::2])
        )
    return pa.record_batch(
        {
            "key": rows["key"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(
                row_indices, span_ends - span_starts, rows.num_rows
            ).astype(np.int64),
            "removed": to_list_array(row_indices, spans, rows.num_rows),
        }
    )


def _position_columns(
    rows: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> dict[str, pa.Array]:
    row_indices = words.text_of(starts)
    relative_starts = pa.array(starts - words.bounds[row_indices], pa.int32())
    return {"key": rows["key"].take(row_indices), "start": relative_starts}


def _window_start_mask(spans: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that start a window in one of their text's ``spans``."""
    row_indices, flat_spans = unnest(spans)
    starts = words.bounds[row_indices] + flat_spans.field("start").to_numpy()
    return range_mask(
        starts, starts + flat_spans.field("windows").to_numpy(), len(words)
    )
