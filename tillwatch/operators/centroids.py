"""Voronoi partitioning around k-means centroids, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwatch.operators.kd_tree import KdTree

_KMEANS_ITERATIONS = 10
_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Centroids:
    """Index that assigns points to the nearest of ``centres`` and searches the ``probes`` nearest.

    Bounding-box pruning is ineffective in high dimensions, but a point's neighbours are still
    concentrated in the few cells with the nearest centroids.
    """

    centres: np.ndarray
    probes: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, points_per_cell: int) -> Centroids:
        """Fit centroids with Lloyd's algorithm, initialised from the leaves of a k-d tree."""
        index = KdTree.grow(sample, points_per_cell)
        for _ in range(_KMEANS_ITERATIONS):
            index = cls(
                np.array(
                    [sample[rows].mean(0) for _, rows in index.home_leaves(sample)]
                )
            )
        return index

    def home_leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return each non-empty cell with the row indices of its assigned points."""
        assignments = np.empty(len(points), np.int64)
        for rows, distances in self._distances(points):
            assignments[rows] = distances.argmin(axis=1)
        return _group_by_cell(assignments, np.arange(len(points)))

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield cells with the row indices of the points that probe them.

        A point skips any cell whose boundary is outside its search radius in ``radii``.
        """
        sq_norms = np.einsum("ij,ij->i", self.centres, self.centres)
        for rows, distances in self._distances(points):
            cells = np.argsort(distances, axis=1, kind="stable")[:, : self.probes]
            nearest = cells[:, :1]
            row_idx = np.arange(len(rows))[:, None]
            dot_products = (self.centres[nearest[:, 0]] @ self.centres.T)[
                row_idx, cells
            ]
            centroid_dist = np.sqrt(
                np.maximum(
                    sq_norms[cells] + sq_norms[nearest] - 2 * dot_products, 1e-300
                )
            )
            boundary_dist = (
                distances[row_idx, cells] - distances[row_idx, nearest]
            ) / (2 * centroid_dist)
            query_idx, probe_idx = np.nonzero(boundary_dist <= radii[rows, None])
            yield from _group_by_cell(cells[query_idx, probe_idx], rows[query_idx])

    def _distances(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances to all centroids.

        The distances omit each point's own squared norm.
        """
        sq_norms = np.einsum("ij,ij->i", self.centres, self.centres)
        batch_size = max(1, _DISTANCES_PER_BATCH // len(self.centres))
        for start in range(0, len(points), batch_size):
            rows = np.arange(start, min(start + batch_size, len(points)))
            yield rows, sq_norms - 2 * points[rows] @ self.centres.T


def _group_by_cell(
    cells: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    unique_cells, offsets = np.unique(cells[order], return_index=True)
    return zip(unique_cells.tolist(), np.split(rows[order], offsets[1:]))
