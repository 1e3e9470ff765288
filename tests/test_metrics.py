import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    average_precision,
    make_df,
    get_physical_plan,
    roc_auc,
    collect_sorted_rows,
)
from tillwatch.operators import metrics
from tillwatch.operators.approximate_metrics import approximate_ranking_metrics
from tillwatch.queries import evaluation

EDGE_CASE_SCORES = {
    "mixed": [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.2)],
    "no fraud": [(0, 0.1), (0, 0.3)],
    "all tied": [(0, 0.4), (1, 0.4), (1, 0.4)],
}


def make_scores_df(spark, scores_by_model):
    rows = [
        (name, txn_id, *pair)
        for name, pairs in scores_by_model.items()
        for txn_id, pair in enumerate(pairs)
    ]
    return make_df(
        spark, "model_name string, txn_id bigint, class int, score double", *rows
    )


@pytest.fixture(scope="module")
def sweep(spark):
    return metrics.threshold_sweep(make_scores_df(spark, EDGE_CASE_SCORES))


def test_drops_invalid_and_duplicate_scores(spark):
    pairs = [
        (1, 1.0),
        (2, 0.5),
        (None, 0.5),
        (0, None),
        (0, float("nan")),
        (0, 1.5),
        (0, -0.1),
    ]
    scores_df = make_scores_df(spark, {"m": pairs})
    assert collect_sorted_rows(
        metrics.filter_valid_scores(scores_df.union(scores_df))
    ) == [("m", 0, 1, 1.0)]


def test_auc_handles_ties_and_missing_classes(sweep):
    assert_same_rows(
        collect_sorted_rows(
            metrics.evaluate(sweep), "model_name", "auc_roc", "auc_pr", "f1"
        ),
        [
            ("mixed", 0.875, 5 / 6, 0.8),
            ("no fraud", None, 0, 0),
            ("all tied", 0.5, 2 / 3, 0),
        ],
    )


def test_median_and_best_f1_thresholds(sweep):
    assert collect_sorted_rows(metrics.median_threshold(sweep)) == [
        ("all tied", 0.4, 3, 3),
        ("mixed", 0.5, 3, 4),
        ("no fraud", 0.2, 1, 2),
    ]
    assert collect_sorted_rows(metrics.best_f1_threshold(sweep)) == [
        ("all tied", 0.4, 2, 1, 0, 0.8, 0.0),
        ("mixed", 0.5, 2, 1, 0, 0.8, 0.8),
        ("no fraud", 0.3, 0, 1, 0, 0.0, 0.0),
    ]


def test_pr_and_roc_curves_without_positive_labels(sweep):
    no_fraud_df = sweep.where("model_name = 'no fraud'")
    assert collect_sorted_rows(
        metrics.precision_recall_curve(no_fraud_df).drop("model_name")
    ) == [
        (0, None, 1.0, 0.0),
        (1, 0.3, 0.0, 1.0),
        (2, 0.1, 0.0, 1.0),
    ]
    assert collect_sorted_rows(metrics.roc_curve(no_fraud_df), "tpr", "fpr") == [
        (None, 0),
        (None, 0.5),
        (None, 1),
    ]


def test_classification_report_omits_missing_class(spark):
    counts_df = metrics.outcome_counts(
        make_scores_df(spark, {"m": EDGE_CASE_SCORES["no fraud"]})
    )
    assert collect_sorted_rows(
        metrics.classification_report(counts_df).drop("model_name")
    ) == [
        ("0", 1.0, 1.0, 1.0, 2),
        ("accuracy", None, None, 1.0, 2),
        ("macro avg", 1.0, 1.0, 1.0, 2),
        ("weighted avg", 1.0, 1.0, 1.0, 2),
    ]
    assert [
        row[-1] for row in collect_sorted_rows(metrics.confusion_matrix(counts_df))
    ] == [2, 0, 0, 0]


def test_example_cases_fall_back_or_omit_missing_outcomes(spark):
    cases_df = metrics.example_cases(make_scores_df(spark, EDGE_CASE_SCORES), "txn_id")
    assert collect_sorted_rows(
        cases_df.where("model_name != 'mixed'"), *cases_df.columns[:3], "is_fallback"
    ) == [
        ("all tied", "false_negative", 1, True),
        ("all tied", "false_positive", 0, False),
        ("all tied", "true_positive", 1, False),
        ("no fraud", "false_positive", 1, False),
    ]


def test_large_score_set_is_evaluated_in_segments(spark):
    num_rows, id_col = 400_000, col("id")
    scores_df = spark.range(num_rows).select(
        lit("m").alias("model_name"),
        (id_col % 10 == 0).cast("int").alias("class"),
        ((id_col / num_rows) ** 8).alias("score"),
    )
    result_df = metrics.evaluate_scores(scores_df)
    labels = (np.arange(num_rows) % 10 == 0)[::-1]
    precisions = np.cumsum(labels) / np.arange(1, num_rows + 1)
    assert "_segment" in get_physical_plan(result_df)
    assert result_df.first()["auc_pr"] == pytest.approx(
        precisions[labels].mean(), abs=1e-12
    )


def assert_valid_estimates(estimates_df, scores_df):
    scores_pdf = scores_df.toPandas()
    rows = estimates_df.collect()
    assert sorted(row["model_name"] for row in rows) == sorted(
        set(scores_pdf["model_name"])
    )
    for row in rows:
        model_pdf = scores_pdf[scores_pdf["model_name"] == row["model_name"]]
        labels = model_pdf["class"].to_numpy()
        scores = model_pdf["score"].to_numpy()
        assert (row["total_rows"], row["fraud_count"]) == (len(model_pdf), labels.sum())
        if labels.any():
            assert row["auc_roc"] == pytest.approx(roc_auc(labels, scores), abs=0.005)
            assert row["auc_pr"] == pytest.approx(
                average_precision(labels, scores), abs=0.005
            )
        else:
            assert (row["auc_roc"], row["auc_pr"]) == (None, 0)
        tail_counts = (scores < row["median_score"]).sum(), (
            scores > row["median_score"]
        ).sum()
        assert max(tail_counts) <= 0.501 * len(model_pdf) + 1


def test_approximate_metrics_are_accurate_when_scores_fall_in_one_bin(spark):
    clustered_pairs = [(int(i >= 1800), 0.5 + i * 1e-9) for i in range(2000)]
    scores_df = make_scores_df(
        spark,
        {**EDGE_CASE_SCORES, "crowded": clustered_pairs, "ends": [(0, 0.0), (1, 1.0)]},
    )
    assert_valid_estimates(approximate_ranking_metrics(scores_df), scores_df)


def test_approximate_metrics_are_accurate_for_logged_scores(spark, medium):
    assert_valid_estimates(
        evaluation.approx_ranking_metrics(spark, medium.folder), medium.scores()
    )
