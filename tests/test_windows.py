import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    brute_force_counts,
    make_df,
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
)
from tillwatch.operators import windows

SPANS = {"short": 7, "long": 120}


def make_skewed_events():
    """Build events with a hot key, a burst at one timestamp, many sparse keys, and nulls."""
    rng = random.Random(2)
    pairs = [("busy", rng.randrange(-200, 200)) for _ in range(400)]
    pairs += [
        ("burst", timestamp)
        for timestamp in [50] * 300 + [43, 49, 51, 57, 58, 170, 171]
    ]
    pairs += [(f"quiet{rng.randrange(60)}", rng.randrange(300)) for _ in range(200)]
    pairs += [(None, 5), (None, 6), ("busy", None), ("busy", None), (None, None)]
    return [(event_id, *pair) for event_id, pair in enumerate(pairs)]


def compute_trailing_counts(spark, segment_rows):
    df = make_df(spark, "id bigint, key string, moment bigint", *make_skewed_events())
    return windows.trailing_counts(
        df, col("key"), col("moment"), SPANS, "id", segment_rows
    )


@pytest.mark.parametrize("segment_rows", [1, 5, 64, windows.SEGMENT_ROWS])
def test_trailing_counts_match_brute_force_for_any_segment_size(spark, segment_rows):
    short_counts, long_counts = (
        brute_force_counts(make_skewed_events(), span) for span in SPANS.values()
    )
    expected = [
        (*event, short_counts[event[0]], long_counts[event[0]])
        for event in make_skewed_events()
    ]
    assert collect_sorted_rows(compute_trailing_counts(spark, segment_rows)) == expected


def test_trailing_counts_are_correct_when_segment_boundaries_are_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(windows, "_MAX_CUTS", 4)
    assert collect_as_dict(
        compute_trailing_counts(spark, 1), "id", "long"
    ) == brute_force_counts(make_skewed_events(), SPANS["long"])


@pytest.mark.parametrize("moments", [1, 20_000])
def test_burst_events_and_expiry_markers_are_split_across_segments(
    spark, monkeypatch, moments
):
    marker_dfs = []
    original_count_marks = windows._count_marks

    def capture_markers(marks, spans):
        marker_dfs.append(marks)
        return original_count_marks(marks, spans)

    monkeypatch.setattr(windows, "_count_marks", capture_markers)
    burst_df = spark.range(20_000)
    timestamp = col("id") % moments
    counts_df = windows.trailing_counts(
        burst_df, lit(1), timestamp, {"day": 10**6}, "id", 320
    )
    assert collect_sorted_rows(counts_df) == [
        (event_id, event_id % moments) for event_id in range(20_000)
    ]
    assert (
        marker_dfs[0]
        .groupBy(*windows._SALTED_SEGMENT_KEYS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )


def test_segmentation_applies_only_to_oversized_groups(spark):
    assert "_segment" in get_physical_plan(compute_trailing_counts(spark, 64))
    assert (
        get_physical_plan(compute_trailing_counts(spark, windows.SEGMENT_ROWS)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("segment_rows", [1, 40, windows.SEGMENT_ROWS])
def test_running_sums_match_brute_force(spark, segment_rows):
    rng = random.Random(3)
    expected = []
    for key, size in [(None, 90), ("huge", 700), ("one", 1), ("small", 8)]:
        terms = [rng.randrange(-5, 9) for _ in range(size)]
        sort_keys = sorted(rng.random() for _ in range(size))
        expected += [
            (key, *row, sum(terms)) for row in zip(sort_keys, terms, accumulate(terms))
        ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = make_df(spark, "key string, place double, term int", *shuffled_rows)
    sum_exprs = {"sum": col("term")}
    sums_df = windows.running_sums(df, ["key"], col("place"), sum_exprs, segment_rows)
    assert collect_sorted_rows(sums_df) == expected
