from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    NOON,
    make_df,
    collect_as_dict,
    make_purchase,
    purchases,
    collect_sorted_rows,
)
from tillwatch.operators import fraud_rates, rules
from tillwatch.operators.histograms import class_histograms

COUNTRY_STATS_SCHEMA = (
    "country string, total_transactions bigint, fraud_count bigint, fraud_rate double"
)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([0, 0, 0, 1, 1], [(0, 3, 60.0, 1.5, 40.0), (1, 2, 40.0, 1.5, 40.0)]),
        (
            [0] * 15 + [1] + [None] * 16,
            [(0, 15, 93.8, 15.0, 3.125), (1, 1, 6.3, 15.0, 3.125)],
        ),
        ([0, 0], [(0, 2, 100.0, 1.0, 0.0)]),
        ([None], []),
    ],
)
def test_class_distribution(spark, labels, expected):
    df = make_df(spark, "class int", *[(label,) for label in labels])
    assert collect_sorted_rows(fraud_rates.class_distribution(df)) == expected


def test_unlabelled_purchases_count_in_totals_but_not_in_rates(spark):
    df = make_df(
        spark, "source string, class int", (" a", 1), ("a", None), ("", None), (None, 1)
    )
    assert collect_sorted_rows(fraud_rates.by_category(df, ["source"])) == [
        ("source", "", 1, 0, None),
        ("source", "a", 2, 1, 1.0),
    ]


def test_top_countries_require_min_transactions_and_break_ties_by_name(spark):
    rows = [
        ("b", 100, 50, 0.5),
        ("Z", 200, 100, 0.5),
        ("c", 99, 99, 1.0),
        ("d", 500, 0, None),
    ]
    ranked_df = fraud_rates.top_by_rate(make_df(spark, COUNTRY_STATS_SCHEMA, *rows))
    assert collect_sorted_rows(ranked_df, "rank", "country") == [(1, "Z"), (2, "b")]


def test_histograms_match_numpy(spark):
    values_by_class = {0: [-3.0, 0.0, 0.5, 1.0, 5.0, 5.0], 1: [7.0, 7.0]}
    rows = [
        (label, value) for label, values in values_by_class.items() for value in values
    ]
    rows += [(0, None), (0, np.nan), (0, np.inf), (1, -np.inf), (None, 99.0)]
    result = class_histograms(
        make_df(spark, "class int, x double", *rows), ["x"], 4
    ).toPandas()
    for label, values in values_by_class.items():
        histogram = result[result["class"] == label].sort_values("bin")
        counts, edges = np.histogram(values, 4)
        assert histogram["row_count"].tolist() == counts.tolist()
        assert [*histogram["bin_lower"], histogram["bin_upper"].max()] == edges.tolist()
        assert histogram["density"].tolist() == pytest.approx(
            np.histogram(values, 4, density=True)[0]
        )


def test_rules_at_boundary_values(spark):
    half_hour = timedelta(minutes=30)
    five_am = NOON.replace(hour=5)
    prior_times = [five_am - timedelta(seconds=seconds) for seconds in (3600, 2, 1)]
    df = purchases(
        spark,
        *[make_purchase(n, purchase_time=time) for n, time in enumerate(prior_times)],
        make_purchase(
            3, purchase_time=five_am, signup_time=five_am - half_hour, age=25
        ),
        make_purchase(4, signup_time=NOON + half_hour, age=24),
        make_purchase(5, purchase_time=None, age=None),
    )
    assert collect_sorted_rows(
        rules.add_flags(df), "txn_id", *rules.STANDARD_RULES, "flag_count"
    )[2:] == [
        (2, False, False, True, False, 1),
        (3, False, True, False, False, 1),
        (4, True, False, False, True, 2),
        (5, False, False, False, False, 0),
    ]
    assert rules.build_blocklist(df).collect() == [(1, 1, five_am, five_am, 3)]


def test_rule_thresholds_are_configurable(spark):
    df = purchases(
        spark, make_purchase(1, label=1), make_purchase(2), make_purchase(3, label=None)
    )
    custom_rules = {
        "midday": rules.NightPurchaseRule(11, 13),
        "child": rules.YoungBuyerRule(16),
    }
    assert collect_sorted_rows(rules.backtest(df, custom_rules)) == [
        ("child", 0, 0, 0.0, 0.0),
        ("midday", 2, 1, 0.5, 1.0),
    ]


@pytest.mark.parametrize(
    ("rates", "tiers"),
    [
        ([0.1, 0.1, 0.2, 0.3], ["low", "low", "medium", "high"]),
        ([0.1, 0.2], ["low", "high"]),
        ([0.1, 0.1], ["medium", "medium"]),
    ],
)
def test_country_tiers(spark, rates, tiers):
    rated = [(f"c{n}", 100, 0, rate) for n, rate in enumerate(rates)]
    unrated = [
        ("Unknown", 900, 0, 0.9),
        ("few", 99, 0, 0.0),
        ("unlabelled", 100, 0, None),
    ]
    tiers_df = rules.country_tiers(
        make_df(spark, COUNTRY_STATS_SCHEMA, *rated, *unrated)
    )
    countries = [row[0] for row in rated + unrated]
    assert collect_as_dict(tiers_df, "country", "risk_tier") == dict(
        zip(countries, tiers + ["unrated"] * 3)
    )
