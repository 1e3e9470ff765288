"""Vectorised tokenisation and word hashing for text batches, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import (
    mix_hash64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)

# Alphabets: lookup tables that flag which UTF-8 bytes are part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# An odd number near 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenised texts, with words indexed consecutively across the batch.

    ``data`` holds the texts, each followed by a space, at the byte offsets in ``text_starts``.
    ``edges`` interleaves the start and end offsets of the words. Text ``i`` spans the word indices
    from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenise ``texts``, lowercasing ASCII letters if ``lower`` is set."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        in_word = np.frombuffer(data.translate(alphabet), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        bounds = np.searchsorted(edges, text_starts) // 2
        return cls(data.lower() if lower else data, text_starts, edges, bounds)

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def starts(self) -> np.ndarray:
        """The byte offset of each word."""
        return self.edges[::2]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.edges[1::2] - self.starts

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-text counts, start indices and stop indices of ``width``-word shingles.

        A text with fewer words yields a single shingle, or none if it has no words.
        """
        widths = np.minimum(self.counts, width)
        shingle_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = ranges(self.bounds[:-1], shingle_counts)
        return shingle_counts, starts, starts + np.repeat(widths, shingle_counts)

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``word_indices``."""
        offsets = np.append(self.edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return words_and_separators.take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches."""
        starts, lengths = self.starts, self.lengths
        hashes = mix_hash64(self.load(starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = long_words[sizes_to_parent_indices(tail_counts)]
        offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = mix_hash64(
            self.load(starts[word_indices] + offsets, lengths[word_indices] - offsets)
        )
        hashes[long_words] += np.add.reduceat(
            mix_hash64(tail_hashes + offsets.view(np.uint64)),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return mix_hash64(hashes + lengths.view(np.uint64))

    def load(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class RollingHash:
    """Computes a 64-bit polynomial hash of any slice of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(hashes) + 1)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range from ``starts`` to ``stops``."""
        return mix_hash64(
            (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
