import numpy as np
import pytest

from tests.support import (
    collect_as_arrays,
    pairwise_distances,
    examples,
    collect_sorted_rows,
    standardise,
)
from tillwatch.errors import InputError
from tillwatch.operators import balancing
from tillwatch.queries import preparation


def make_labelled_examples(spark, *class_sizes):
    labels = np.repeat(range(len(class_sizes)), class_sizes)
    return examples(
        spark, np.random.default_rng(7).normal(size=(len(labels), 2)), labels
    )


def test_synthetic_rows_interpolate_between_nearest_neighbours(spark, medium):
    ids, labels, matrix = collect_as_arrays(medium.examples("train"))
    scaled = standardise(matrix)
    balanced_df = preparation.smote_oversample(spark, medium.folder).cache()
    original_ids, _, original_features = collect_as_arrays(
        balancing.drop_synthetic_rows(balanced_df)
    )
    assert original_ids.tolist() == ids.tolist()
    assert np.allclose(original_features, scaled, rtol=0, atol=1e-9)

    synthetic = balanced_df.where("row_id IS NULL").toPandas()
    assert synthetic["class"].tolist() == [1] * (sum(labels == 0) - sum(labels == 1))
    minority = scaled[labels == 1]
    base, neighbour = (
        np.searchsorted(ids[labels == 1], synthetic[column])
        for column in ("base_id", "neighbour_id")
    )
    interpolated = minority[base] + synthetic["gap"].to_numpy()[:, None] * (
        minority[neighbour] - minority[base]
    )
    assert np.allclose(np.stack(synthetic["features"]), interpolated, rtol=0, atol=1e-9)

    distances = pairwise_distances(minority)
    neighbour_ranks = (
        distances[base] < distances[base, neighbour][:, None] - 1e-8
    ).sum(axis=1)
    assert np.bincount(neighbour_ranks) / len(synthetic) == pytest.approx(
        [0.2] * 5, abs=0.04
    )
    assert len(set(base)) > 0.99 * len(minority)
    assert np.sort(synthetic["gap"]) == pytest.approx(
        np.linspace(0, 1, len(synthetic)), abs=0.04
    )


def test_oversampling_depends_on_seed_not_partitioning(spark):
    df = make_labelled_examples(spark, 60, 9)
    result = collect_sorted_rows(balancing.oversample(df))
    assert result == collect_sorted_rows(balancing.oversample(df.repartition(5)))
    assert result != collect_sorted_rows(balancing.oversample(df, seed=7))


def test_synthetic_row_generation_uses_default_parallelism(spark):
    synthetic_df = balancing.oversample(make_labelled_examples(spark, 2000, 6)).where(
        "row_id IS NULL"
    )
    num_partitions = synthetic_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("sizes", [(6, 40), (30, 6, 11), (8, 8), (2, 2)])
def test_oversamples_every_class_to_majority_size(spark, sizes):
    balanced_df = balancing.oversample(make_labelled_examples(spark, *sizes))
    rows = collect_sorted_rows(balanced_df, "class", balancing.example_id(balanced_df))
    assert np.bincount([label for label, _ in rows]).tolist() == [max(sizes)] * len(
        sizes
    )
    assert len({example_id for _, example_id in rows}) == len(rows)


@pytest.mark.parametrize("sizes", [(40, 5), (40,)])
def test_too_few_minority_rows_raise_input_error(spark, sizes):
    with pytest.raises(InputError, match="at least 6 rows"):
        balancing.oversample(make_labelled_examples(spark, *sizes))


@pytest.mark.parametrize(("sizes", "weights"), [((6, 2), [2 / 3, 2.0]), ((3,), [1.0])])
def test_class_weights(spark, sizes, weights):
    weighted_df = balancing.add_class_weights(make_labelled_examples(spark, *sizes))
    assert sorted(set(collect_sorted_rows(weighted_df, "class", "weight"))) == list(
        enumerate(weights)
    )


@pytest.mark.parametrize(("sizes", "minority"), [((2, 3), 0), ((3, 2), 1), ((2, 2), 1)])
def test_filter_minority_class(spark, sizes, minority):
    minority_df = balancing.filter_minority_class(make_labelled_examples(spark, *sizes))
    assert set(collect_sorted_rows(minority_df, "class")) == {(minority,)}
