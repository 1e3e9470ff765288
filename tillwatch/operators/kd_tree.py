"""An in-memory k-d tree for a bounded set of points, such as a sample or one task's block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Distances equal to this many decimal places are ties, broken by the smaller id.
DISTANCE_DECIMALS = 9
TIE_MARGIN = 10.0**-DISTANCE_DECIMALS

_LEAF_POINTS = 256
_SPLIT_SAMPLE_SIZE = 512
_RELATIVE_ERROR = 1e-12
_QUERIES_PER_BATCH = 4096


@dataclass(frozen=True)
class KdTree:
    """A k-d tree with the root at node 0 and every parent numbered before its children.

    ``splits`` maps an internal node to ``(axis, threshold, left)``; the right child is
    ``left + 1``. ``low`` and ``high`` hold the corners of each node's bounding box.
    """

    splits: dict[int, tuple[int, float, int]]
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree whose leaves hold at most ``leaf_size`` points, or only identical points."""
        splits, stack = {}, [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) <= leaf_size:
                continue
            sample_rows = rows[:: max(1, len(rows) // _SPLIT_SAMPLE_SIZE)]
            if split := _choose_split(points[sample_rows]) or _choose_split(
                points[rows]
            ):
                axis, threshold = split
                left = 2 * len(splits) + 1
                splits[node] = (axis, threshold, left)
                left_mask = points[rows, axis] <= threshold
                stack += [(left, rows[left_mask]), (left + 1, rows[~left_mask])]
        return cls(splits)

    def home_leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to leaves and yield each non-empty leaf with its ascending row indices."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.splits:
                axis, threshold, left = self.splits[node]
                left_mask = points[rows, axis] <= threshold
                stack += [(left, rows[left_mask]), (left + 1, rows[~left_mask])]
            elif len(rows):
                yield node, rows

    def with_boxes(
        self, boxes: dict[int, tuple[np.ndarray, np.ndarray]], width: int
    ) -> KdTree:
        """Return a copy of the tree with bounding boxes propagated up from its non-empty leaves."""
        low = np.full((2 * len(self.splits) + 1, width), np.inf)
        high = -low
        for leaf, corners in boxes.items():
            low[leaf], high[leaf] = corners
        for node in sorted(self.splits, reverse=True):
            left = self.splits[node][2]
            low[node] = np.minimum(low[left], low[left + 1])
            high[node] = np.maximum(high[left], high[left + 1])
        return replace(self, low=low, high=high)

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the row indices of the points within ``radius`` of its bounding box.

        The caller may reduce entries of ``radius`` in place between iterations.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.splits:
                axis, _, left = self.splits[node]
                coords = points[rows, axis]
                stack.append(
                    (left + 1, rows[self.low[left + 1, axis] - coords < radius[rows]])
                )
                stack.append(
                    (left, rows[coords - self.high[left, axis] < radius[rows]])
                )
            elif len(rows):
                offsets = points[rows]
                offsets -= np.clip(offsets, self.low[node], self.high[node])
                yield node, rows[np.sqrt(_squared_norms(offsets)) < radius[rows]]


def nearest(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    radius: np.ndarray,
    k: int,
    slack: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest neighbours within each query's radius, excluding the query itself.

    Returns query row indices, neighbour ids and distances, sorted by row, distance and id. A leaf
    is pruned unless it could contain a neighbour that is closer by a factor of ``1 + slack``.
    """
    id_order = np.argsort(ids)
    points, ids = points[id_order], ids[id_order]
    tree = KdTree.grow(points, _LEAF_POINTS)
    # An oversized leaf holds identical points, so only the first k + 1 can be selected.
    leaves = {
        leaf: rows if len(rows) <= _LEAF_POINTS else rows[: k + 1]
        for leaf, rows in tree.home_leaves(points)
    }
    boxes = {
        leaf: (points[rows].min(0), points[rows].max(0))
        for leaf, rows in leaves.items()
    }
    tree = tree.with_boxes(boxes, points.shape[1])

    pruning_radius = (radius + TIE_MARGIN) / (1 + slack)
    candidates = [(np.empty(0, np.int64), ids[:0], np.empty(0))]

    def scan_leaf(leaf: int, leaf_query_rows: np.ndarray) -> None:
        leaf_rows = leaves[leaf]
        for start in range(0, len(leaf_query_rows), _QUERIES_PER_BATCH):
            rows = leaf_query_rows[start : start + _QUERIES_PER_BATCH]
            limit = pruning_radius[rows] * (1 + slack)
            limit, pairs = _find_candidate_pairs(
                queries[rows], points[leaf_rows], limit, k
            )
            pruning_radius[rows] = limit / (1 + slack)
            query_rows = rows[pairs[0]]
            point_rows = leaf_rows[pairs[1]]
            distances = np.sqrt(
                _squared_norms(queries[query_rows] - points[point_rows])
            )
            candidates.append(
                (query_rows, ids[point_rows], distances.round(DISTANCE_DECIMALS))
            )

    query_leaves = np.empty(len(queries), np.int64)
    for leaf, rows in tree.home_leaves(queries):
        query_leaves[rows] = leaf
        scan_leaf(leaf, rows)
    for leaf, rows in tree.leaves_within(queries, pruning_radius):
        scan_leaf(leaf, rows[query_leaves[rows] != leaf])

    query_rows, neighbour_ids, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((neighbour_ids, distances, query_rows))
    order = order[neighbour_ids[order] != query_ids[query_rows[order]]]
    ranks = np.arange(len(order)) - np.searchsorted(
        query_rows[order], query_rows[order]
    )
    top_k = order[ranks < k]
    return query_rows[top_k], neighbour_ids[top_k], distances[top_k]


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, limit: np.ndarray, k: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the distance limits tightened by one leaf, and the pairs that may lie within them.

    A matrix product computes all squared distances quickly but inexactly, so the comparison
    includes an error tolerance. One of the ``k + 1`` nearest points may be the query itself.
    """
    queries = queries - points[0]
    points = points - points[0]
    query_norms = _squared_norms(queries)
    point_norms = _squared_norms(points)
    partial_sq_dists = queries @ (-2 * points.T) + point_norms
    tolerance = _RELATIVE_ERROR * (query_norms + point_norms.max())
    if len(points) > k:
        sq_dist_bound = (
            np.partition(partial_sq_dists, k, axis=1)[:, k] + query_norms + tolerance
        )
        limit = np.minimum(limit, np.sqrt(np.maximum(sq_dist_bound, 0)) + TIE_MARGIN)
    return limit, np.nonzero(
        partial_sq_dists <= (limit**2 - query_norms + tolerance)[:, None]
    )


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis and its mean, or None if all points are identical.

    Splitting on the mean separates the zeros and ones of an indicator feature.
    """
    low, high = points.min(0), points.max(0)
    if np.all(low == high):
        return None
    axis = int(np.argmax(np.where(low < high, points.var(0), -1)))
    threshold = np.clip(
        points[:, axis].mean(), low[axis], np.nextafter(high[axis], -np.inf)
    )
    return axis, float(threshold)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
