"""Token counts per document section, using offset mapping.

Encoding sections separately miscounts, because tokens can cross section boundaries. Instead, each
document is encoded once in full. Token character spans are then joined to section spans, and an
attribution rule allocates the tokens that cross a boundary. This takes one pass and no shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    length,
    lit,
    split,
    struct,
    transform,
)

from tillwatch.errors import InputError
from tillwatch.functions.arrow import to_list_array
from tillwatch.llm.batches import (
    distinct,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    broadcast_value,
    slice_batches,
    unnest,
)
from tillwatch.llm.corpus import text_or_empty
from tillwatch.sources import files

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's pre-tokenization pattern, which splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ATTRIBUTION_RULES = ("first", "last", "proportional")

# The regex engine overflows its stack at about a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 2**19
_RESULT_SCHEMA = """
    doc_id bigint, n_chars bigint, n_tokens bigint, n_crossing bigint,
    sections array<struct<name: string, start: bigint, end: bigint, tokens: double>>
"""


def line_sections(text: Column) -> Column:
    """Return one section per line, including its line break and named by its line number."""
    return transform(
        split(text, "\n"),
        lambda line, index: _section_struct(index + 1, length(line) + 1),
    )


def concat_fields(separator: str, **fields: Column) -> dict[str, Column]:
    """Concatenate fields into ``text`` with ``sections``; separators belong to the next field."""
    parts = [
        concat_ws("", lit(separator if index else ""), value.cast("string"))
        for index, value in enumerate(fields.values())
    ]
    sections = [
        _section_struct(lit(name), length(part)) for name, part in zip(fields, parts)
    ]
    return {"text": concat(*parts), "sections": array(*sections)}


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "first",
    vocabulary: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_tokens``, ``n_crossing`` and ``sections`` for each row.

    ``sections`` lists the ``name`` and length in ``chars`` of consecutive parts of the text, by
    default its lines. Sections are truncated at the end of the text, and null or negative lengths
    count as 0. Each is returned with its span and its ``tokens`` count; the counts sum to
    ``n_tokens`` if the sections cover the text.

    ``n_crossing`` counts tokens that cross a section boundary. ``rule`` assigns each to the
    section of its ``first`` or ``last`` character, or splits it into ``proportional`` shares.

    ``vocabulary`` is a file of BPE ranks, read from ``TOKENIZER_DIR`` by default. Special tokens
    are treated as plain text, and null text as empty. Each text is encoded in one piece, except
    that it is split after every 524,288 consecutive whitespace characters.
    """
    if rule not in ATTRIBUTION_RULES:
        raise InputError(f"the rule must be one of {ATTRIBUTION_RULES}")
    get_ranks = broadcast_value(docs.sparkSession, _read_ranks(docs, vocabulary))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows in slice_batches(batches):
            encoder = encoder or _Encoder(get_ranks(), pattern)
            yield _count_section_tokens(rows, encoder, rule)

    text = text_or_empty()
    sections_col = line_sections(text) if sections is None else sections
    rows = docs.select(
        col("doc_id").cast("bigint"), text.alias("text"), sections_col.alias("sections")
    )
    return rows.mapInArrow(count_partition, _RESULT_SCHEMA)


def _section_struct(name: Column, chars: Column) -> Column:
    return struct(name.cast("string").alias("name"), chars.alias("chars"))


def _read_ranks(docs: DataFrame, vocabulary: str | None) -> dict[bytes, int]:
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("name a vocabulary file or set TOKENIZER_DIR")
        vocabulary = "file://" + os.path.join(
            os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
        )
    entries = map(
        str.split, files.read_text(docs.sparkSession, vocabulary).splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


class _Encoder:
    """A byte-level tokenizer that returns character spans; tokens may share a character."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        ids = np.array(list(ranks.values()))
        sizes = np.array(list(map(len, ranks)))
        is_lead_byte = np.frombuffer(b"".join(ranks) + b" ", np.uint8) >> 6 != 0b10
        self._new_chars = np.bincount(
            np.repeat(ids, sizes)[is_lead_byte[:-1]], minlength=ids.max() + 1
        )
        self._continues = np.zeros(ids.max() + 1, bool)
        self._continues[ids] = ~is_lead_byte[sizes_to_offsets(sizes)[:-1]]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token counts per text, and token start and end offsets in the concatenation."""
        encoded = [self._encode(text) for text in texts]
        ids = np.concatenate(encoded)
        offsets = sizes_to_offsets(self._new_chars[ids])
        return (
            np.array(list(map(len, encoded))),
            offsets[:-1] - self._continues[ids],
            offsets[1:],
        )

    def _encode(self, text: str) -> np.ndarray:
        whitespace_runs = (
            re.finditer(r"\s{2,}", text) if len(text) > _MAX_WHITESPACE_RUN else ()
        )
        split_offsets = [
            offset
            for run in whitespace_runs
            for offset in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
        ]
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])
        )
        encode = self._encoding.encode_to_numpy
        return np.concatenate(
            [encode(chunk, disallowed_special=()) for chunk in chunks]
        )


def _count_section_tokens(
    rows: pa.RecordBatch, encoder: _Encoder, rule: str
) -> pa.RecordBatch:
    texts = rows["text"].to_pylist()
    n_tokens, token_starts, token_ends = encoder.spans(texts)
    n_chars = np.array(list(map(len, texts)))

    row_indices, sections = unnest(rows["sections"])
    section_offsets = sizes_to_offsets(
        sections.field("chars").fill_null(0).to_numpy().clip(0)
    )
    base_offsets = section_offsets[np.searchsorted(row_indices, row_indices)]
    relative_starts = np.minimum(
        section_offsets[:-1] - base_offsets, n_chars[row_indices]
    )
    relative_ends = np.minimum(section_offsets[1:] - base_offsets, n_chars[row_indices])
    text_offsets = sizes_to_offsets(n_chars)[row_indices]
    starts = relative_starts + text_offsets
    ends = relative_ends + text_offsets

    # Interval join: find the tokens that overlap each section, then those fully contained in it.
    overlap_start = np.searchsorted(token_ends, starts, "right")
    overlap_stop = np.where(
        ends > starts, np.searchsorted(token_starts, ends), overlap_start
    )
    contained_start = np.searchsorted(token_starts, starts).clip(
        overlap_start, overlap_stop
    )
    contained_stop = np.searchsorted(token_ends, ends, "right").clip(
        contained_start, overlap_stop
    )
    n_leading = contained_start - overlap_start
    n_trailing = overlap_stop - contained_stop
    section_indices = np.concatenate(
        [sizes_to_parent_indices(n_leading), sizes_to_parent_indices(n_trailing)]
    )
    crossing = np.concatenate(
        [ranges(overlap_start, n_leading), ranges(contained_stop, n_trailing)]
    )

    crossing_starts = token_starts[crossing]
    crossing_ends = token_ends[crossing]
    overlap_chars = np.minimum(crossing_ends, ends[section_indices]) - np.maximum(
        crossing_starts, starts[section_indices]
    )
    weights_by_rule = {
        "first": crossing_starts >= starts[section_indices],
        "last": crossing_ends <= ends[section_indices],
        "proportional": overlap_chars / (crossing_ends - crossing_starts),
    }
    token_counts = np.bincount(
        section_indices, weights_by_rule[rule], len(row_indices)
    ) + (contained_stop - contained_start).astype(float)
    crossing_rows = np.searchsorted(np.cumsum(n_tokens), distinct(crossing), "right")
    section_stats = pa.StructArray.from_arrays(
        [sections.field("name"), relative_starts, relative_ends, token_counts],
        ["name", "start", "end", "tokens"],
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_chars": n_chars,
            "n_tokens": n_tokens,
            "n_crossing": np.bincount(crossing_rows, minlength=len(texts)),
            "sections": to_list_array(row_indices, section_stats, len(texts)),
        }
    )
