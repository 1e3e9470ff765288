import math
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col

from tests.support import examples, make_df, collect_as_dict, collect_sorted_rows
from tillwatch.errors import InputError
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import BoostedLearner, extract_node_table
from tillwatch.models.linear import LinearClassifier
from tillwatch.models.tree_math import Node, predict_leaf_values
from tillwatch.models.trees import TreeClassifier
from tillwatch.operators.scaling import Scaler
from tillwatch.sources.schemas import LINEAR_TERMS

LINEAR_MODEL = LinearClassifier(("a", "b"), (1.0, 0.0), (2.0, 1.0), (4.0, -1.0), 0.5)


def split(feature, threshold, left, right):
    return Node(left.cover + right.cover, 0.0, feature, threshold, 1.0, left, right)


def make_random_tree(rng, depth, features):
    if depth == 0 or rng.random() < 0.15:
        return Node(int(rng.integers(1, 50)), float(rng.normal()))
    children = [make_random_tree(rng, depth - 1, features) for _ in range(2)]
    return split(int(rng.integers(features)), float(rng.integers(4)), *children)


def expected_output(node, row, known_features):
    if node.left is None:
        return node.value
    if node.feature in known_features:
        child = node.left if row[node.feature] <= node.threshold else node.right
        return expected_output(child, row, known_features)
    children = node.left, node.right
    return (
        sum(
            child.cover * expected_output(child, row, known_features)
            for child in children
        )
        / node.cover
    )


def brute_force_shapley(roots, row):
    feature_indices = range(len(row))
    coalitions = [
        frozenset(c)
        for size in range(len(row) + 1)
        for c in combinations(feature_indices, size)
    ]
    coalition_values = {
        c: sum(expected_output(root, row, c) for root in roots) for c in coalitions
    }
    weights = [1 / len(row) / math.comb(len(row) - 1, size) for size in feature_indices]
    shap_values = [
        sum(
            (coalition_values[coalition | {feature}] - coalition_values[coalition])
            * weights[len(coalition)]
            for coalition in coalitions
            if feature not in coalition
        )
        for feature in feature_indices
    ]
    return (
        shap_values,
        coalition_values[frozenset()],
        coalition_values[frozenset(feature_indices)],
    )


def assert_exact_shap_values(spark, roots, matrix):
    model = FraudModel(TreeClassifier([f"f{i}" for i in range(matrix.shape[1])], roots))
    for row in model.explain(model.score(examples(spark, matrix))).collect():
        shap_values, base_value, margin = brute_force_shapley(roots, row["features"])
        assert row["contributions"] == pytest.approx(shap_values, abs=1e-12)
        assert (row["base_value"], row["margin"]) == pytest.approx(
            (base_value, margin), abs=1e-12
        )


def test_shap_values_with_repeated_and_unused_features_and_single_leaf_tree(spark):
    rng = np.random.default_rng(8)
    roots = [Node(9, 0.3), *(make_random_tree(rng, 6, features=5) for _ in range(4))]
    assert_exact_shap_values(spark, roots, rng.integers(0, 5, (12, 6)))


def test_shap_values_for_deep_tree(spark):
    rng, tree = np.random.default_rng(9), Node(5, 1.0)
    for feature in range(10):
        tree = split(feature, 3.0, tree, make_random_tree(rng, 0, 0))
    assert_exact_shap_values(spark, [tree], rng.integers(0, 5, (4, 10)))


def test_exported_tree_scores_match_spark_ml(spark):
    matrix = np.random.default_rng(10).normal(size=(300, 3))
    train_df = examples(spark, matrix, matrix[:, 0] * matrix[:, 1] > 0.5)
    feature_names = ("a", "b", "c")
    native_model = BoostedLearner(trees=4, max_depth=3).fit_native(
        train_df, len(feature_names)
    )
    exported_model = FraudModel(
        TreeClassifier.from_table(
            extract_node_table(spark, native_model, feature_names), feature_names
        )
    )
    predictions_df = native_model.transform(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    expected = collect_as_dict(
        predictions_df, "row_id", vector_to_array(col("probability"))[1]
    )
    assert collect_as_dict(
        exported_model.score(train_df), "row_id", "score"
    ) == pytest.approx(expected, abs=1e-12)
    assert [root.cover for root in exported_model.classifier.roots] == [300] * 4


def test_save_overwrites_model_of_different_type(spark, tmp_path):
    tree_classifier = TreeClassifier(
        ("a", "b"), (make_random_tree(np.random.default_rng(11), 4, 2), Node(3, 1.0))
    )
    for model in (
        FraudModel(tree_classifier, Scaler((1.0, 2.0), (3.0, 4.0))),
        FraudModel(LINEAR_MODEL),
    ):
        model.save(spark, tmp_path / "models" / "current")
        assert FraudModel.load(spark, tmp_path / "models" / "current") == model
    with pytest.raises(InputError, match="trained on other features"):
        FraudModel.load(spark, tmp_path / "models" / "current", ["b", "a"])


def test_linear_contributions_are_relative_to_feature_means(spark):
    model = FraudModel(LINEAR_MODEL)
    explained_df = model.explain(model.score(examples(spark, [[1, 0.5], [3, 2.5]])))
    assert collect_sorted_rows(
        explained_df, "margin", "prediction", "base_value", "contributions"
    ) == [
        (0.0, 1, 1.0, [-2.0, 1.0]),
        (2.0, 1, 1.0, [2.0, -1.0]),
    ]


def test_extreme_margins_produce_valid_probabilities(spark):
    scored_df = FraudModel(LINEAR_MODEL).score(examples(spark, [[-1e6, 0], [1e6, 0]]))
    assert collect_sorted_rows(scored_df, "score") == [(0.0,), (1.0,)]


def test_rejects_linear_term_without_matching_feature(spark):
    terms_df = make_df(
        spark, LINEAR_TERMS, ("(intercept)", 0.0, 1.0, 0.0), ("c", 0.0, 1.0, 1.0)
    )
    with pytest.raises(InputError, match="lacks the columns c"):
        LinearClassifier.from_table(terms_df, ["a"])


def test_rejects_feature_vectors_of_wrong_length(spark):
    model = FraudModel(TreeClassifier(("a", "b"), (Node(1, 0.0),)))
    with pytest.raises(PySparkException, match="must have 2 features"):
        model.score(examples(spark, [[1.0]])).collect()


def test_rejects_mismatched_scaler():
    model = FraudModel(LINEAR_MODEL, Scaler((1.0, 2.0), (1.0, 1.0)))
    assert model.for_rows_scaled_by(model.scaler).scaler is None
    with pytest.raises(InputError, match="another scaler"):
        model.for_rows_scaled_by(Scaler((1.0, 2.5), (1.0, 1.0)))


@pytest.mark.parametrize("leaves", [64, 700])
def test_scoring_peak_memory_is_bounded_for_deep_trees(leaves):
    def build_balanced_tree(low, high):
        if high - low == 1:
            return Node(1, low / 7)
        middle = (low + high) // 2
        return split(
            0,
            middle - 1,
            build_balanced_tree(low, middle),
            build_balanced_tree(middle, high),
        )

    root = build_balanced_tree(0, leaves)
    columns = np.arange(100_000.0)[None] % leaves
    tracemalloc.start()
    try:
        leaf_values, (_, peak_bytes) = (
            predict_leaf_values(root, columns),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert np.array_equal(leaf_values, columns[0] / 7)
    assert peak_bytes < 4 * columns.nbytes
