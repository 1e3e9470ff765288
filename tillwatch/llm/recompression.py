"""Recompress word sequences and select anchor symbols for matching identical windows.

Each round follows Jez, "Recompression: A Simple and Powerful Technique for Word Equations"
(2016): compress runs of a symbol, then compress pairs of a left and a right symbol. A symbol's name
is a hash of its parts, and one bit of that hash marks it as left or right. All tasks therefore
assign the same names without sharing a dictionary.

Identical passages may be parsed differently at their boundaries, so every symbol tracks its
context: the range of words that determined it. Wherever those words recur, so does the symbol.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.batches import changes, mix_hash64

_SENTINEL = 2**31


@dataclass(frozen=True)
class Symbols:
    """A parsed sequence: each symbol's name hash, size in words and context ``[lows, highs)``."""

    names: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def parse(cls, hashes: np.ndarray, window_size: int) -> Symbols:
        """Recompress words until a typical context is nearly half a window long."""
        positions = np.arange(len(hashes))
        symbols = cls(hashes, np.ones_like(positions), positions, positions + 1)
        # Symbols grow by a third per round; after r rounds the context length is 12 ((4/3)^r - 1).
        num_rounds = int(math.log(1 + window_size / 24, 4 / 3)) if len(hashes) else 0
        for round_index in range(num_rounds):
            symbols = symbols._name_runs()._name_pairs(round_index)
        return symbols

    def anchors(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return the index of the longest symbol whose context fits in each window, or -1 if none.

        Ties are broken by name, then by position, so the result depends only on the window's words.
        """
        first = np.searchsorted(self.lows, starts)
        stop = np.searchsorted(self.highs, starts + window_size, "right")
        name_bits = (self.names >> np.uint64(40)).view(np.int64)
        ranks = (
            -np.minimum(self.sizes, 127) << 56
            | name_bits << 32
            | np.arange(len(self.names))
        )
        min_ranks = np.minimum.reduceat(
            np.append(ranks, 0), np.column_stack([first, stop]).ravel()
        )
        return np.where(first < stop, min_ranks[::2] & (2**32 - 1), -1)

    def _name_runs(self) -> Symbols:
        starts = np.flatnonzero(changes(self.names))
        run_lengths = np.diff(starts, append=len(self.names))
        names = self.names[starts]
        runs = np.flatnonzero(run_lengths > 1)
        names[runs] = mix_hash64(
            names[runs] + mix_hash64(run_lengths[runs].view(np.uint64))
        )
        return self._merged(names, starts, starts - 1, starts + run_lengths)

    def _name_pairs(self, bit: int) -> Symbols:
        is_left = self.names & np.uint64(1 << bit) == 0
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        names = self.names[starts]
        pairs = np.flatnonzero(is_pair_start[starts])
        names[pairs] = mix_hash64(
            mix_hash64(names[pairs]) + self.names[starts[pairs] + 1]
        )
        # Paired or not, a left symbol depends on its successor and a right one on its predecessor.
        leftmost = starts - 1 + is_left[starts]
        return self._merged(names, starts, leftmost, leftmost + 1)

    def _merged(
        self,
        names: np.ndarray,
        starts: np.ndarray,
        leftmost: np.ndarray,
        rightmost: np.ndarray,
    ) -> Symbols:
        """Build merged symbols whose contexts span those of ``leftmost`` through ``rightmost``."""
        lows = np.append(self.lows, -1)[leftmost]
        highs = np.append(self.highs, _SENTINEL)[rightmost]
        return Symbols(names, np.add.reduceat(self.sizes, starts), lows, highs)
