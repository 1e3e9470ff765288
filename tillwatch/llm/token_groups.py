"""Shingle sets, and groups of them stored as a token union with a bit matrix.

The token-group matrix is that of Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity
Search" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import distinct, sizes_to_offsets
from tillwatch.llm.words import RollingHash, TokenizedTexts

_TOKEN_BATCH_SIZE = 8192


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 63-bit tokens.

    Long shingles sort first, since they are the least likely to recur by chance.
    """
    words = TokenizedTexts.of(texts, lower=True)
    sizes, starts, stops = words.shingles(width)
    hashes = RollingHash(words.hashes()).between(starts, stops)
    letters = sizes_to_offsets(words.lengths)
    shortness = 63 - np.minimum((letters[stops] - letters[starts]) * 3 // width, 63)
    tokens = shortness << 57 | (hashes >> np.uint64(7)).view(np.int64)
    return [
        distinct(tokens[a:b]) for a, b in pairwise(sizes_to_offsets(sizes).tolist())
    ]


@dataclass(frozen=True)
class TokenGroup:
    """Sets of these ``sizes``: their sorted ``union``, and for each token a bit per set."""

    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> TokenGroup:
        """Store sets as a group; the more alike they are, the less room it takes."""
        union = distinct(np.concatenate(sets))
        bits = np.zeros((len(union), -(-len(sets) // 8)), np.uint8)
        for member, tokens in enumerate(sets):
            bits[np.searchsorted(union, tokens), member // 8] |= 128 >> member % 8
        return cls(np.array(list(map(len, sets))), union, bits)

    def links(self, other: TokenGroup, threshold: Fraction) -> np.ndarray:
        """Which sets here reach the Jaccard ``threshold`` with which sets of ``other``.

        A set overlaps no member of a group more than it overlaps the union. Only sets that pass
        this bound are compared, and if there is none the groups stay closed.
        """
        if other is self:
            here = there = np.flatnonzero(np.bitwise_count(self.bits).sum(axis=1) > 1)
        else:
            places = np.searchsorted(other.union, self.union) % len(other.union)
            here = np.flatnonzero(other.union[places] == self.union)
            there = places[here]
        linked = np.zeros((len(self.sizes), len(other.sizes)), bool)
        mine = self._qualifying(here, threshold)
        theirs = other._qualifying(there, threshold)
        if len(mine) and len(theirs):
            shared = np.zeros((len(mine), len(theirs)), np.int64)
            for left, right in zip(self._rows(here), other._rows(there)):
                product = left[:, mine].T.astype(np.float32) @ right[:, theirs].astype(
                    np.float32
                )
                shared += product.astype(np.int64)
            either = self.sizes[mine, None] + other.sizes[theirs] - shared
            linked[np.ix_(mine, theirs)] = meets_threshold(shared, either, threshold)
        if other is self:
            np.fill_diagonal(linked, False)
        return linked

    def _qualifying(self, tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
        overlaps = sum(rows.sum(axis=0, dtype=np.int64) for rows in self._rows(tokens))
        return np.flatnonzero(meets_threshold(overlaps, self.sizes, threshold))

    def _rows(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        for first in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            packed = self.bits[tokens[first : first + _TOKEN_BATCH_SIZE]]
            yield np.unpackbits(packed, axis=1, count=len(self.sizes))


def meets_threshold(part, whole, threshold: Fraction):
    """Whether ``part / whole`` is at least ``threshold``, exactly; for arrays and columns alike."""
    return part * threshold.denominator >= whole * threshold.numerator


def roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and for the columns of a link matrix, the first row that each can reach."""
    unreached = len(linked)
    of_rows = np.arange(unreached, dtype=np.int16)
    while True:
        of_columns = np.where(linked, of_rows[:, None], unreached).min(axis=0)
        reached = np.minimum(
            of_rows, np.where(linked, of_columns, unreached).min(axis=1)
        )
        if np.array_equal(reached, of_rows):
            return of_rows, of_columns
        of_rows = reached[reached]
