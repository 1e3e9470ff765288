"""Wu-Manber multi-pattern search for word sequences in a batch of texts.

Follows Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), treating words as
characters. The batch is split into lanes whose cursors advance together in one vectorised step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from tillwatch.llm.batches import mix_hash64, sizes_to_parent_indices, ranges
from tillwatch.llm.words import TokenizedTexts

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class PatternTable:
    """An index of ``length``-word patterns that begin at word indices ``starts`` in ``source``.

    ``shifts`` maps the hash of the search window's last block to the minimum distance to the next
    match. ``buckets`` holds the sorted keys of the patterns in ``order``: the high 32 bits hash a
    pattern's last block and the low 32 bits hash the preceding words.
    """

    source: TokenizedTexts
    starts: np.ndarray
    length: int
    shifts: np.ndarray
    buckets: np.ndarray
    order: np.ndarray

    @classmethod
    def build(
        cls, source: TokenizedTexts, starts: np.ndarray, length: int
    ) -> PatternTable:
        """Index patterns of equal length; including a shorter one would reduce all shifts."""
        hashes = source.hashes()
        block_size = _block_size(length)
        max_shift = min(length - block_size + 1, 255)
        num_blocks = min(len(source), len(starts) * max_shift)
        shifts = np.full(2 ** (16 * num_blocks).bit_length(), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            shifts[
                _hash_slots(
                    hashes, starts + length - shift - block_size, block_size, shifts
                )
            ] = shift
        buckets = _bucket_keys(hashes, starts, length)
        order = np.argsort(buckets)
        return cls(source, starts, length, shifts, buckets[order], order)

    def search(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match. Matches never span texts."""
        starts = self._unskipped(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = _bucket_keys(hashes, starts, self.length)
        bucket_starts = np.searchsorted(self.buckets, keys)
        bucket_sizes = np.searchsorted(self.buckets, keys, "right") - bucket_starts
        starts = starts[sizes_to_parent_indices(bucket_sizes)]
        pattern_ids = self.order[ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            expected = self.source.spellings(self.starts[pattern_ids] + offset)
            is_match = pc.equal(words.spellings(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _unskipped(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start indices that the shift table can't rule out."""
        block_size = _block_size(self.length)
        stop = len(hashes) - self.length + 1
        cursors = np.arange(0, stop, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, stop)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_slots(
                    hashes, cursors + self.length - block_size, block_size, self.shifts
                )
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)


def _block_size(length: int) -> int:
    return min(_BLOCK_WORDS, (length + 1) // 2)


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        combined = mix_hash64(combined + hashes[starts + offset])
    return combined


def _hash_slots(
    hashes: np.ndarray, starts: np.ndarray, block_size: int, table: np.ndarray
) -> np.ndarray:
    return _hash_ngrams(hashes, starts, block_size).view(np.int64) & (len(table) - 1)


def _bucket_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = _block_size(length)
    suffix_hashes = _hash_ngrams(hashes, starts + length - block_size, block_size)
    return (suffix_hashes & ~_LOW_32_MASK) | (
        _hash_ngrams(hashes, starts, length - block_size) & _LOW_32_MASK
    )
