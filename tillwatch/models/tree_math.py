"""Margins and exact Shapley values of one decision tree for a batch of rows.

``columns`` holds a batch with shape (features, rows), so that each split reads contiguous memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss

# For paths with up to this many features, enumerate all bitmasks instead of finding distinct ones.
_TABULATED_FEATURES = 8


class Node(NamedTuple):
    """A leaf with a ``value``, or a split that sends ``feature <= threshold`` to the ``left``."""

    cover: int
    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    gain: float = 0.0
    left: Node | None = None
    right: Node | None = None


def predict_leaf_values(root: Node, columns: np.ndarray) -> np.ndarray | float:
    """Return the value of the leaf that each row reaches.

    Splits select leaf indices using byte arithmetic; values are looked up only once.
    """
    leaf_values = []
    leaf_indices = _assign_leaf_indices(root, columns, leaf_values)
    return np.array(leaf_values).take(leaf_indices)


def expected_value(node: Node) -> float:
    """Return the cover-weighted mean leaf value, which is the output when no feature is known."""
    if node.left is None:
        return node.value
    return (
        sum(child.cover * expected_value(child) for child in (node.left, node.right))
        / node.cover
    )


def tree_depth(node: Node) -> int:
    """Return the number of splits on the longest path."""
    return (
        0
        if node.left is None
        else 1 + max(tree_depth(node.left), tree_depth(node.right))
    )


def quadrature_rule(max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for trees up to ``max_depth``."""
    points, weights = leggauss(max(1, (max_depth + 1) // 2))
    return (points + 1) / 2, weights / 2


def add_shapley_values(
    root: Node,
    columns: np.ndarray,
    quadrature: tuple[np.ndarray, np.ndarray],
    out: np.ndarray,
) -> None:
    """Add the tree's Shapley values to ``out``, which has the same shape as ``columns``.

    A split on an absent feature takes the cover-weighted mean of its children. Each leaf is then a
    separate cooperative game over the features on its path, and a row's values depend only on which
    features violate the path's split conditions. That set is passed down the tree as a bitmask.
    """

    def traverse(
        node: Node, cover_ratios: dict[int, float], violations: np.ndarray
    ) -> None:
        if node.left is not None:
            cover_ratios = {
                **cover_ratios,
                node.feature: cover_ratios.get(node.feature, 1.0),
            }
            bit = 1 << list(cover_ratios).index(node.feature)
            goes_left = (columns[node.feature] <= node.threshold) * bit
            for child, new_violations in (
                (node.left, goes_left ^ bit),
                (node.right, goes_left),
            ):
                ratio = cover_ratios[node.feature] * child.cover / node.cover
                traverse(
                    child,
                    {**cover_ratios, node.feature: ratio},
                    violations | new_violations,
                )
        elif cover_ratios:
            if len(cover_ratios) <= _TABULATED_FEATURES:
                masks = np.arange(1 << len(cover_ratios))
                mask_indices = violations
            else:
                masks, mask_indices = np.unique(violations, return_inverse=True)
            values = node.value * _leaf_shapley_values(
                masks, np.array(list(cover_ratios.values())), *quadrature
            )
            for feature, values_by_mask in zip(cover_ratios, values):
                out[feature] += values_by_mask.take(mask_indices)

    traverse(root, {}, np.zeros(columns.shape[1], np.int64))


def _assign_leaf_indices(
    node: Node, columns: np.ndarray, leaf_values: list[float]
) -> np.ndarray:
    """Append the subtree's leaves to ``leaf_values`` and return each row's index into that list."""
    if node.left is None:
        leaf_values.append(node.value)
        return np.array(len(leaf_values) - 1, np.min_scalar_type(len(leaf_values) - 1))
    left, right = [
        _assign_leaf_indices(child, columns, leaf_values)
        for child in (node.left, node.right)
    ]
    return right - (right - left) * (columns[node.feature] <= node.threshold).view(
        np.uint8
    )


def _leaf_shapley_values(
    masks: np.ndarray, cover_ratios: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return Shapley values, by feature and bitmask, for the probability of reaching one leaf.

    That probability is a product with one factor per feature: its cover ratio if absent, else 1
    or 0. By Owen's formula (1972), a Shapley value is the integral, over the inclusion probability
    t, of the feature's marginal effect times the other features' expected factors.
    """
    follows_path = 1 - ((masks >> np.arange(len(cover_ratios))[:, None]) & 1)
    effects = follows_path - cover_ratios[:, None]
    factors = cover_ratios[:, None, None] + effects[:, :, None] * points
    return effects * (factors.prod(axis=0) * weights / factors).sum(axis=2)
