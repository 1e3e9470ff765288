from datetime import datetime

import numpy as np
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_as_dict, collect_sorted_rows, run_sql
from tillwatch.operators import cleaning, profiling
from tillwatch.queries import quality, shared_sql

INPUT_SCHEMA = (
    "user_id bigint, Paid_Date string, amount double, age int, channel string"
)
VALID_TIMESTAMP = "2024-01-05 10:30:00"
# Synthetic rows with extra whitespace, a NaN, an invalid date and a duplicate that only appears after cleaning.
DIRTY_ROWS = [
    (1, f" {VALID_TIMESTAMP}", 100.0, 20, "b "),
    (1, VALID_TIMESTAMP, 100.0, 20, "\tb"),
    (2, "2024-02-30 00:00:00", 300.0, 31, ""),
    (4, VALID_TIMESTAMP, float("nan"), 40, " "),
    (None, VALID_TIMESTAMP, 200.0, None, None),
]


def test_cleaning_imputes_from_all_rows_before_dropping(spark):
    paid_at = datetime(2024, 1, 5, 10, 30)
    assert collect_sorted_rows(
        cleaning.clean(make_df(spark, INPUT_SCHEMA, *DIRTY_ROWS))
    ) == [
        (1, paid_at, 100.0, 20.0, "b"),
        (1, paid_at, 200.0, 25.5, ""),
        (4, paid_at, 150.0, 40.0, ""),
    ]


def test_audit_reports_counts_for_every_step(spark):
    raw_df = make_df(spark, INPUT_SCHEMA, *DIRTY_ROWS)
    cleaner = cleaning.Cleaner.fit(raw_df)
    assert collect_sorted_rows(cleaner.audit(raw_df, cleaner.clean(raw_df))) == [
        (0, "raw", 5, 4, 0),
        (1, "typed", 5, 5, 0),
        (2, "filled", 5, 1, 0),
        (3, "complete", 4, 0, 1),
        (4, "distinct", 3, 0, 1),
    ]


def test_all_null_column_is_not_imputed_and_drops_all_rows(spark):
    raw_df = make_df(
        spark, "a double, b string, c double", (1.0, None, None), (None, None, np.nan)
    )
    assert cleaning.clean(raw_df).count() == 0
    assert collect_sorted_rows(cleaning.compute_fill_values(raw_df)) == [
        ("a", 1, 1.0, None),
        ("b", 2, None, None),
        ("c", 2, None, None),
    ]


def test_empty_table(spark):
    raw_df = make_df(spark, INPUT_SCHEMA)
    cleaner = cleaning.Cleaner.fit(raw_df)
    assert {
        row[2:]
        for row in collect_sorted_rows(cleaner.audit(raw_df, cleaner.clean(raw_df)))
    } == {(0, 0, 0)}
    assert {
        row[3:] for row in collect_sorted_rows(profiling.column_profile(raw_df))
    } == {(0, 0, 0)}
    assert collect_sorted_rows(profiling.approx_medians(raw_df, ["age"])) == [
        ("age", 0, 0, None)
    ]


def test_column_names_with_special_characters(spark):
    raw_df = make_df(
        spark, "`net.value` double, `shop, town` string", (1.0, None), (None, "x")
    )
    assert cleaning.clean(raw_df).collect() == [(1.0, "x")]


def test_deduplication_treats_nan_as_null_and_is_whitespace_sensitive(spark):
    raw_df = make_df(
        spark, "a double, b string", (None, "x"), (np.nan, "x"), (None, "x ")
    )
    deduplicated_df = cleaning.deduplicate_with_counts(raw_df)
    assert collect_sorted_rows(deduplicated_df) == [(None, "x", 2), (None, "x ", 1)]
    assert cleaning.summarise_duplicates(deduplicated_df) == (3, 2, 1)


def test_content_hash_ids_are_unique_and_independent_of_partitioning(spark):
    input_df = spark.range(500).select(col("id").alias("n"))
    baseline_df, repartitioned_df = (
        cleaning.add_content_hash_ids(df, "key")
        for df in (input_df, input_df.repartition(7))
    )
    assert collect_as_dict(baseline_df, "key", "n") == collect_as_dict(
        repartitioned_df, "key", "n"
    )
    assert len(collect_as_dict(baseline_df, "key", "n")) == 500


def test_approximate_medians_are_within_rank_error_bound(spark, medium):
    transactions = medium.table("card_transactions").toPandas()
    results = quality.approx_fill_medians(spark, medium.folder).collect()
    assert len(results) == 30
    for column, non_null_count, null_count, median in results:
        values = transactions[column].dropna()
        assert (non_null_count, null_count) == (
            len(values),
            len(transactions) - len(values),
        )
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * non_null_count + 1
        )


def test_approximate_distinct_counts_are_within_tolerance(spark, medium):
    _, exact_rows = run_sql(
        medium,
        f"""SELECT coalesce(purchase_time::DATE::VARCHAR, 'all'), count(*), count(DISTINCT country),
            count(DISTINCT user_id), count(DISTINCT {shared_sql.strip_whitespace("device_id")})
        FROM ({shared_sql.join_country("shop_transactions")})
        WHERE purchase_time IS NOT NULL GROUP BY ROLLUP (purchase_time::DATE) ORDER BY 1""",
    )
    estimates = collect_sorted_rows(
        quality.approx_distinct_counts(spark, medium.folder)
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    exact_counts = np.array([row[2:] for row in exact_rows])
    assert np.all(
        abs([row[2:] for row in estimates] - exact_counts)
        <= np.maximum(3, 0.05 * exact_counts)
    )


def test_distinct_estimates_ignore_duplicates_and_count_empty_string(spark):
    input_df = spark.range(200_000).withColumn(
        "at", lit(VALID_TIMESTAMP).cast("timestamp_ntz")
    )
    measures = {"ids": col("id"), "blank": lit(""), "none": lit(None).cast("string")}
    baseline, with_duplicates = (
        collect_sorted_rows(
            profiling.approx_distinct_by_day(df, "at", measures), *measures
        )
        for df in (input_df.coalesce(1), input_df.union(input_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert abs(baseline[0][0] - 200_000) < 10_000
    assert baseline[0][1:] == (1, 0)
