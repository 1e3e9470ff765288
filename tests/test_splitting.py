import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    make_df,
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
)
from tillwatch.operators import splitting
from tillwatch.queries import preparation, quality


def make_labelled_df(spark, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return make_df(spark, "id bigint, class int", *enumerate(labels))


def assert_proportion_close(flags, expected):
    assert abs(np.mean(flags) - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(flags)
    )


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ({0: 901, 1: 100}, {0: 181, 1: 20}),
        ({0: 2, 1: 2}, {0: 1}),
        ({0: 7, 1: 1, 2: 4}, {0: 2, 2: 1}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_split_sizes_are_exact(spark, sizes, held_out):
    rows = splitting.stratified_split(make_labelled_df(spark, sizes), "id").collect()
    assert Counter(row["class"] for row in rows if row["split"] == "test") == held_out
    assert (
        Counter(row["class"] for row in rows if row["split"] in ("train", "test"))
        == sizes
    )


def test_split_depends_on_seed_not_partitioning(spark):
    df = make_labelled_df(spark, {0: 900, 1: 100})
    split_df = splitting.stratified_split(df, "id")
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        splitting.stratified_split(df.repartition(5), "id")
    )
    assert collect_sorted_rows(split_df) != collect_sorted_rows(
        splitting.stratified_split(df, "id", seed=7)
    )
    assert "Exchange" not in get_physical_plan(split_df)


@pytest.mark.parametrize("sizes", [{0: 503, 1: 54}, {0: 3, 1: 3, 2: 1}])
def test_folds_are_balanced_per_class_and_overall(spark, sizes):
    rows = splitting.stratified_folds(make_labelled_df(spark, sizes), "id").collect()
    for labels in [sizes, *([label] for label in sizes)]:
        counts = np.bincount(
            [row["fold"] for row in rows if row["class"] in labels], minlength=5
        )
        assert len(counts) == 5
        assert np.ptp(counts) <= 1


def test_purchase_split_is_independent_of_id_order(spark, medium):
    rows = collect_sorted_rows(preparation.stratified_split(spark, medium.folder))
    is_test = [split == "test" for _, _, split in rows]
    assert len(rows) == medium.purchases("class").dropna().count()
    assert sum(is_test) == math.ceil(len(rows) / 5)
    assert_proportion_close(is_test[: len(rows) // 2], 0.2)


def test_folds_are_independent_of_id_order(spark, medium):
    rows = collect_sorted_rows(preparation.stratified_kfold(spark, medium.folder))
    for label in (0, 1):
        assert_proportion_close(
            np.diff([fold for _, row_label, fold in rows if row_label == label]) == 0,
            0.2,
        )


def test_sampling_is_not_biased_by_duplicates(spark):
    df = spark.range(30_000).withColumn(
        "id", when(col("id") < 600, col("id")).otherwise(0)
    )
    sample = collect_sorted_rows(splitting.sample_exactly(df, 50, "id"))
    assert len(set(sample)) == 50
    assert sample == collect_sorted_rows(
        splitting.sample_exactly(spark.range(600), 50, "id")
    )
    assert sample != collect_sorted_rows(splitting.sample_exactly(df, 50, "id", seed=7))
    assert splitting.sample_exactly(df, 1000, "id").count() == 600


def test_purchase_sample_is_representative(spark, medium):
    population = collect_as_dict(medium.purchases("class"), "txn_id", "class")
    sample = collect_as_dict(
        quality.sample_transactions(spark, medium.folder), "txn_id", "class"
    )
    assert len(sample) == 5000
    assert sample.items() <= population.items()
    assert_proportion_close(np.array(list(sample)) < np.median(list(population)), 0.5)
    fraud_rate = np.mean([label == 1 for label in population.values()])
    assert_proportion_close([label == 1 for label in sample.values()], fraud_rate)
