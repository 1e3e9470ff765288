"""Learner tests. Boosting uses few trees because the checks don't depend on the tree count."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import (
    examples,
)
from tillwatch.errors import InputError
from tillwatch.models import learners
from tillwatch.models.learners import (
    BoostedLearner,
    LogisticLearner,
    default_feature_names,
)


@pytest.mark.parametrize("learner", [LogisticLearner(), BoostedLearner()])
def test_single_class_raises_input_error(spark, learner):
    with pytest.raises(InputError, match="both classes"):
        learner.fit(examples(spark, [[1.0], [2.0]]), ["a"])


def test_boosting_is_independent_of_partitioning_and_row_order(small):
    splits = small.unnamed_splits()
    learner = BoostedLearner(trees=3, max_depth=3)
    shuffled_df = splits.train.repartition(3).sortWithinPartitions(desc("row_id"))
    first, second = (
        learner.fit(df, splits.feature_names) for df in (splits.train, shuffled_df)
    )
    assert first == second


def test_boosting_is_independent_of_parallelism(spark, monkeypatch):
    # Use more rows than Spark ML would sample for 255 bins, and enough for several tasks.
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(80_000, 27)).round(2)
    df = examples(
        spark, matrix, matrix[:, :3].sum(axis=1) > rng.normal(size=80_000)
    ).cache()
    models = []
    for cores in (1, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        models.append(
            BoostedLearner(trees=3).fit(
                df.repartition(cores), default_feature_names(df)
            )
        )
    assert models[0] == models[1]


def test_large_fit_limits_task_count_for_histogram_shuffle(spark, monkeypatch):
    task_counts = []
    original_in_fixed_order = learners._in_fixed_order

    def record_task_count(train, tasks):
        task_counts.append(tasks)
        return original_in_fixed_order(train, tasks)

    monkeypatch.setattr(learners, "_in_fixed_order", record_task_count)
    df = examples(spark, np.eye(30), np.arange(30) % 2)
    BoostedLearner(trees=1, max_depth=1).fit_native(
        df, 30, {0: 2_400_000, 1: 2_400_000}
    )
    assert task_counts == [12]


def test_split_thresholds_reproduce_node_cover(spark):
    rng = np.random.default_rng(2)
    matrix = np.hstack(
        [np.zeros((900, 1)), rng.exponential(size=(900, 2)) * [1e-3, 1e9]]
    )
    df = examples(spark, matrix, rng.random(900) < 0.3)

    def assert_cover_matches(node, node_rows):
        assert node.cover == len(node_rows)
        if node.left is not None:
            left_mask = node_rows[:, node.feature] <= node.threshold
            assert_cover_matches(node.left, node_rows[left_mask])
            assert_cover_matches(node.right, node_rows[~left_mask])

    for root in BoostedLearner(trees=2).fit(df, "abc").roots:
        assert root.left is not None
        assert_cover_matches(root, matrix)


def test_constant_features_produce_single_leaf_trees(spark):
    model = BoostedLearner(trees=2).fit(
        examples(spark, np.ones((50, 2)), np.arange(50) % 2), "ab"
    )
    assert [root.left for root in model.roots] == [None, None]
