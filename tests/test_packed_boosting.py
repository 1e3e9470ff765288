"""Check boosting on packed rows (used for large datasets) against Spark ML and direct row counts."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import examples
from tillwatch.models import learners
from tillwatch.models.learners import BoostedLearner, default_feature_names


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    numeric_features = rng.normal(size=(3000, 3))
    indicators = np.eye(8)[rng.integers(0, 8, 3000), 1:]
    matrix = np.hstack([numeric_features, np.ones((3000, 1)), indicators])
    risk = (
        numeric_features[:, 0] * numeric_features[:, 1]
        + indicators[:, 1]
        - indicators[:, 4]
    )
    return examples(spark, matrix, risk > 1 + 2 * rng.normal(size=3000)).cache()


def flatten_tree(node):
    node_fields = [node.cover, node.value, node.feature, node.threshold, node.gain]
    return (
        node_fields
        if node.left is None
        else node_fields + flatten_tree(node.left) + flatten_tree(node.right)
    )


def test_large_fit_uses_packed_rows_and_node_cover_matches_row_counts(
    spark, monkeypatch
):
    matrix = np.random.default_rng(1).integers(0, 4, (11_000, 100)).astype(float)
    train_df = examples(spark, matrix, matrix[:, :5].sum(axis=1) > 9)
    monkeypatch.delattr(BoostedLearner, "fit_native")

    def assert_node_cover(node, node_rows):
        assert node.cover == len(node_rows) >= 20
        if node.left is not None:
            left_mask = node_rows[:, node.feature] <= node.threshold
            assert_node_cover(node.left, node_rows[left_mask])
            assert_node_cover(node.right, node_rows[~left_mask])

    for root in (
        BoostedLearner(trees=2).fit(train_df, default_feature_names(train_df)).roots
    ):
        assert root.left is not None
        assert_node_cover(root, matrix)
