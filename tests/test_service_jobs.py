"""Tests for production model jobs: evaluation, backtesting, incremental scoring, alternative labels."""

from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    NOON,
    average_precision,
    collect_labels_and_scores,
    make_purchase,
    purchases,
    roc_auc,
    collect_sorted_rows,
    update,
    make_updates_df,
    warehouse,
)
from tillwatch.errors import InputError
from tillwatch.operators.cleaning import Cleaner
from tillwatch.operators.velocity import DAY, HOUR
from tillwatch.plans import evaluation, scoring
from tillwatch.queries import jobs
from tillwatch.sources.tables import read_table


def test_evaluation_matches_brute_force_at_every_threshold(spark, small):
    results = jobs.model_evaluation_job(spark, small.folder).collect()
    assert sorted(row.threshold for row in results) == [0.3, 0.3, 0.5, 0.5, 0.7, 0.7]
    for model_name, table_name in (
        ("boosted", "tree_nodes"),
        ("logistic", "linear_terms"),
    ):
        labels, scores = collect_labels_and_scores(
            small.saved_model(table_name).score(small.examples("test"))
        )
        auc_metrics = roc_auc(labels, scores), average_precision(labels, scores)
        for row in (row for row in results if row.model_name == model_name):
            tn, fp, fn, tp = np.bincount(
                2 * labels + (scores >= row.threshold), minlength=4
            )
            precision_recall_f1 = (
                tp / max(tp + fp, 1),
                tp / (tp + fn),
                2 * tp / (2 * tp + fp + fn),
            )
            assert row[2:] == pytest.approx(
                (tp, fp, fn, tn, *precision_recall_f1, *auc_metrics)
            )


def test_evaluation_rejects_out_of_range_threshold(spark, tmp_path):
    with pytest.raises(InputError, match="between 0 and 1"):
        evaluation.run(spark, tmp_path, tmp_path, tmp_path, thresholds=[50])


@pytest.mark.parametrize(
    "labels, expected", [((0, 1, 0), [(2, "2024-02", 2)]), ((0, 0, 1), [])]
)
def test_backtest_requires_both_classes_in_prior_months(
    spark, tmp_path, labels, expected
):
    purchase_times = datetime(2023, 11, 30), datetime(2023, 12, 1), NOON
    purchase_rows = [
        make_purchase(i, labels[i], purchase_time=time)
        for i, time in enumerate(purchase_times)
    ]
    dataset = warehouse(
        spark, tmp_path, shop_transactions=purchases(spark, *purchase_rows)
    )
    scores_df = jobs.monthly_backtest_job(spark, dataset.folder)
    assert collect_sorted_rows(scores_df, "txn_id", "month", "fitted_rows") == expected


def test_incremental_scoring_uses_history_for_imputation_and_velocity(
    spark, small, tmp_path
):
    history = [
        make_purchase(1, age=20),
        make_purchase(2, age=41, user_id=None, purchase_time=NOON - DAY),
    ]
    updates = [
        update(1, 1, txn_id=1, purchase_time=NOON + 9 * DAY),
        update(2, 1, txn_id=3, age=99),
        update(3, 1, txn_id=3, age=None, purchase_value=float("nan")),
        update(4, 1, txn_id=4, age=99, purchase_time=NOON + HOUR),
        update(5, 1, txn_id=5, signup_time=None),
    ]
    tables = {
        "past": purchases(spark, *history * 2),
        "new": make_updates_df(spark, *updates).drop("class"),
    }
    input_paths = list(
        map(warehouse(spark, tmp_path, **tables).location, ("past", "new", "ip_ranges"))
    )
    for fill_values_path in (None, tmp_path):
        model_path = small.location("tree_nodes")
        scored_df = scoring.score_new_purchases(
            spark, *input_paths, model_path, tmp_path, fill_values=fill_values_path
        )
        expected = [(3, 20.0, 30.5, "Aland", 1), (4, 20.0, 99.0, "Aland", 2)]
        assert collect_sorted_rows(scored_df, *scored_df.columns[:5]) == expected
    assert collect_sorted_rows(read_table(spark, tmp_path / "scoring_report")) == [
        (3, 2, 1)
    ]


def test_single_purchase_with_null_is_scored_using_saved_fill_values(
    spark, small, tmp_path
):
    raw_df = small.table("shop_transactions")
    (cleaner := Cleaner.fit(raw_df)).save(spark, tmp_path)
    assert collect_sorted_rows(
        Cleaner.load(spark, tmp_path).clean(raw_df)
    ) == collect_sorted_rows(cleaner.clean(raw_df))
    single_purchase_df = purchases(spark, make_purchase(1, age=None)).drop("class")
    dataset = warehouse(spark, tmp_path, shop_transactions=single_purchase_df)
    input_paths = *dataset.shop_inputs(), small.location("tree_nodes")
    assert (
        scoring.score_purchases(
            spark, *input_paths, tmp_path, fill_values=tmp_path
        ).count()
        == 1
    )
