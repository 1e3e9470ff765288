"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.batches import changes, ranges

BLOCK_ROWS = 64


class BlockMaxIndex:
    """An inverted index of non-negative sparse vectors, built from (row, term, weight) entries.

    Each term's posting list is split into cells at row-block boundaries, and each cell stores its
    maximum weight. This gives an upper bound on a query's dot product with any row of a block.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order]
        starts = np.flatnonzero(changes(terms) | changes(self._rows // BLOCK_ROWS))
        self._cell_starts = starts
        self._cell_sizes = np.diff(starts, append=len(rows))
        self._cell_blocks = self._rows[starts] // BLOCK_ROWS
        self._cell_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_cells = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        self.opened_blocks = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows by positive dot product and their scores, breaking ties by row.

        Blocks are scored in descending order of upper bound, in batches that double in size, until
        no remaining block can beat the current k-th result.
        """
        counts = self._term_cells[terms + 1] - self._term_cells[terms]
        cells = ranges(self._term_cells[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._cell_blocks[cells]
        bounds = np.bincount(blocks, query_weights * self._cell_maxima[cells])
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        top_rows = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 8
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.opened_blocks += len(batch)
            slots = np.full(len(bounds), -1)
            slots[batch] = np.arange(len(batch))
            in_batch = slots[blocks] >= 0
            sizes = self._cell_sizes[cells[in_batch]]
            postings = ranges(self._cell_starts[cells[in_batch]], sizes)
            block, offset = np.divmod(self._rows[postings], BLOCK_ROWS)
            term_scores = (
                np.repeat(query_weights[in_batch], sizes) * self._weights[postings]
            )
            scores = np.bincount(slots[block] * BLOCK_ROWS + offset, term_scores)
            hits = np.flatnonzero(
                scores >= top_scores[-1] if len(top_rows) == k else scores > 0
            )
            top_rows = np.append(
                top_rows, batch[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS
            )
            top_scores = np.append(top_scores, scores[hits])
            order = np.lexsort((top_rows, -top_scores))[:k]
            top_rows = top_rows[order]
            top_scores = top_scores[order]
            if len(top_rows) == k:
                ties = (bounds[pending] == top_scores[-1]) & (
                    pending * BLOCK_ROWS < top_rows[-1]
                )
                pending = pending[(bounds[pending] > top_scores[-1]) | ties]
        return top_rows, top_scores
