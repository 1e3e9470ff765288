"""Check queries against hand-computed results on small datasets with ties, nulls and blanks."""

from datetime import datetime

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    make_purchase,
    purchases,
    collect_sorted_rows,
    warehouse,
)
from tillwatch.models.tree_math import Node
from tillwatch.models.trees import TreeClassifier
from tillwatch.operators.velocity import HOUR
from tillwatch.queries import analysis, attribution, evaluation, preparation
from tillwatch.sources import schemas
from tillwatch.sources.tables import build_feature_names_table

FEATURE_NAMES = (
    "age",
    "hour_of_day",
    "day_of_week",
    "country_Aland",
    "country_",
    *"abcdefghijklmnopq",
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, purchase_rows=(), **tables):
        data = warehouse(
            spark,
            tmp_path,
            shop_transactions=purchases(spark, *purchase_rows),
            **tables
        )
        assert_same_rows(collect_sorted_rows(query(spark, data.folder)), expected)

    return assert_query_result


@pytest.fixture
def model(spark):
    """Build the model tables for two decision stumps with equal gain.

    The base value is 1. Age contributes 2 or -2; country contributes 3 for Aland, otherwise -1.
    """
    stumps = (
        Node(
            4,
            feature=0,
            threshold=24.0,
            gain=5.0,
            left=Node(2, 2.0),
            right=Node(2, -2.0),
        ),
        Node(
            4, feature=3, threshold=0.5, gain=5.0, left=Node(3, 0.0), right=Node(1, 4.0)
        ),
    )
    # The margins are 6, 2, 2, -2 and 6, so rows 2 and 3 tie at the median score.
    samples = [(1, "test", 1, 24, 1), (2, "test", 0, 25, 1), (3, "test", 0, 20, 0)]
    samples += [(4, "test", 1, 29, 0), (0, "train", 1, 20, 1)]
    rows = [
        (*row[:3], [float(row[3]), 7.0, 0.0, float(row[4])] + [0.0] * 18)
        for row in samples
    ]
    return {
        "tree_nodes": TreeClassifier(FEATURE_NAMES, stumps).to_table(spark),
        "model_features": build_feature_names_table(spark, FEATURE_NAMES),
        "model_rows": make_df(spark, schemas.EXAMPLES, *rows),
    }


def test_shared_devices_exclude_blank_ids_and_null_accounts(check):
    samples = [
        ("A", 1, 1),
        (" A\t", 2, 0),
        ("A", None, None),
        ("B", 1, 1),
        ("B", None, 1),
    ]
    samples += [("b", 2, 0)] + [
        (blank, user, 1) for blank in ("", "\u3000", None) for user in (1, 2)
    ]
    purchase_rows = [
        make_purchase(n, label, device_id=device, user_id=user)
        for n, (device, user, label) in enumerate(samples)
    ]
    check(analysis.shared_devices, [("A", 2, 3, 1, 0.5)], purchase_rows * 2)


def test_top_category_values_break_ties_by_value_and_count_blanks(check):
    sources = ["z", " z", "", None, None, None, *"gfedcba"]
    purchase_rows = [
        make_purchase(n, source=s, browser=None, sex=None)
        for n, s in enumerate(sources)
    ]
    ranked = enumerate(zip(["z", "", *"abcdef"], [2] + [1] * 7), 1)
    check(
        analysis.top_category_values,
        [("source", rank, *row) for rank, row in ranked],
        purchase_rows,
    )


def test_top_countries_break_ties_by_name_and_count_unlabelled_purchases(check):
    samples = [(20.0, 1), (10.0, 1), (10.0, None), (10.0, 0), (None, 1), (99.0, 1)]
    purchase_rows = [
        make_purchase(n, label, ip_address=address)
        for n, (address, label) in enumerate(samples)
    ]
    expected = [
        (1, "Unknown", 2, 2, 1.0),
        (2, "Aland", 3, 1, 0.5),
        (3, "Borland", 1, 1, 1.0),
    ]
    check(
        analysis.top_countries_by_fraud_count,
        expected,
        purchase_rows + purchase_rows[:1],
    )


def test_fraud_rate_by_hour_and_weekday_starts_on_monday_and_skips_null_timestamps(
    check,
):
    sunday = datetime(2024, 3, 10, 2, 30)
    monday = datetime(2024, 3, 11)
    samples = [(sunday, 1), (sunday, 0), (monday, None), (None, 1)]
    purchase_rows = [
        make_purchase(n, label, purchase_time=time)
        for n, (time, label) in enumerate(samples)
    ]
    expected = [("hour_of_day", 2, 2, 1, 0.5), ("hour_of_day", 0, 1, 0, None)]
    expected += [("day_of_week", 6, 2, 1, 0.5), ("day_of_week", 0, 1, 0, None)]
    check(analysis.fraud_rate_by_hour_and_weekday, expected, purchase_rows)


def test_fraud_rate_by_velocity_returns_ten_lowest_observed_counts(check):
    hours = [0, *range(13)]
    purchase_rows = [
        make_purchase(n, n % 2, purchase_time=NOON + hour * HOUR)
        for n, hour in enumerate(hours)
    ]
    expected = [(0, 3, 1, 0.5)] + [(n, 1, n % 2, float(n % 2)) for n in range(2, 11)]
    check(
        analysis.fraud_rate_by_velocity,
        expected,
        [*purchase_rows, make_purchase(99, None, user_id=None)],
    )


def test_calibration_includes_upper_bound_in_last_bin_and_skips_invalid_scores(
    spark, check
):
    samples = [
        (0.0, 0),
        (0.1, 0),
        (0.9, 0),
        (1.0, 1),
        (float("nan"), 1),
        (0.5, None),
        (None, 1),
    ]
    scores_df = make_df(
        spark,
        schemas.SCORE_LOG,
        *[(n, "m", 0, *row) for n, row in enumerate(samples)] * 2
    )
    expected = [("m", 0, 1, 0.0, 0.0), ("m", 1, 1, 0.1, 0.0), ("m", 9, 2, 0.95, 0.5)]
    check(evaluation.score_calibration, expected, model_scores=scores_df)


def test_metrics_by_country_give_ties_half_credit_and_keep_unmatched_scores(
    spark, check
):
    samples = [(0.8, 1), (0.8, 0), (0.1, 0), (0.3, 0)]
    scores_df = make_df(
        spark,
        schemas.SCORE_LOG,
        *[(n, "m", None, *row) for n, row in enumerate(samples)]
    )
    expected = [("m", "Aland", 3, 1, 0.75, 0.5), ("m", "Unknown", 1, 0, None, 0.0)]
    purchase_rows = [make_purchase(n) for n in (0, 0, 1, 2)]
    check(
        evaluation.model_metrics_by_country,
        expected,
        purchase_rows,
        model_scores=scores_df,
    )


def test_split_report_centres_constant_feature_without_scaling(spark, check):
    samples = [
        ("train", label, [x, 5.0])
        for label, x in [(0, 0.0), (0, 0.0), (0, 2.0), (1, 2.0)]
    ]
    rows = [(n, *row) for n, row in enumerate([*samples, ("test", 0, [3.0, 9.0])])]
    expected = [
        ("train", 3, 1, 0.25, 3, 3, 0.0, 0.7071),
        ("test", 1, 0, 0.0, 1, 0, 3.0, 1.0),
    ]
    check(
        preparation.split_report,
        expected,
        model_rows=make_df(spark, schemas.EXAMPLES, *rows),
    )


def test_gain_importance_breaks_ties_by_position_and_lists_unused_features(
    check, model
):
    unused = [(name, 0.0, 0) for name in FEATURE_NAMES[1:3] + FEATURE_NAMES[4:20]]
    ranked = enumerate([("age", 5.0, 1), ("country_Aland", 5.0, 1), *unused], 1)
    check(attribution.gain_importance, [(rank, *row) for rank, row in ranked], **model)


def test_country_risk_uses_test_rows_with_country_indicator_set(check, model):
    check(attribution.country_attribution_risk, [("Aland", 2, 0.5, 3.0)], **model)


def test_age_bins_include_lower_bound(check, model):
    expected = [("age", 20.0, 2, 0.5, 2.0), ("age", 25.0, 2, 0.5, -2.0)]
    expected += [("hour_of_day", 7.0, 4, 0.5, 0.0), ("day_of_week", 0.0, 4, 0.5, 0.0)]
    check(attribution.attribution_by_time_and_age, expected, **model)


def test_summary_points_rank_tied_features_by_position(spark, tmp_path, model):
    data = warehouse(spark, tmp_path, **model)
    points_df = attribution.attribution_summary_points(spark, data.folder)
    ranked = ["age", "country_Aland", *FEATURE_NAMES[1:3], *FEATURE_NAMES[4:20]]
    assert collect_sorted_rows(points_df, "feature_rank", "feature") == sorted(
        list(enumerate(ranked, 1)) * 4
    )
    age_rows = collect_sorted_rows(
        points_df.filter("feature = 'age'"), "row_id", "feature_value", "contribution"
    )
    assert_same_rows(
        age_rows, [(1, 24.0, 2.0), (2, 25.0, -2.0), (3, 20.0, 2.0), (4, 29.0, -2.0)]
    )


def test_case_breakdowns_select_first_tied_case_and_sum_to_margin(
    spark, tmp_path, model
):
    steps_df = attribution.case_breakdowns(
        spark, warehouse(spark, tmp_path, **model).folder
    )
    columns = "case_name", "row_id", "feature", "base_value", "running_total"
    expected = [
        ("true_positive", 1, "age", 1, 3),
        ("true_positive", 1, "q", 1, 6),
        ("false_positive", 2, "age", 1, -1),
        ("false_positive", 2, "q", 1, 2),
        ("false_negative", 4, "age", 1, -1),
        ("false_negative", 4, "q", 1, -2),
    ]
    assert_same_rows(
        collect_sorted_rows(steps_df.filter("feature in ('age', 'q')"), *columns),
        expected,
    )
