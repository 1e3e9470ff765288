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
from tillwatch.operators import neighbours
from tillwatch.operators.cleaning import clean
from tillwatch.operators.neighbours import APPROXIMATE, SearchEffort, nearest_neighbours
from tillwatch.queries import preparation

RNG = np.random.default_rng(6)
DATASETS = {
    "numbers and rare indicators": np.hstack(
        [RNG.normal(size=(900, 3)), 9 * (RNG.random((900, 12)) < 0.03)]
    ),
    "a third are copies": np.vstack([RNG.normal(size=(800, 2)), np.zeros((400, 2))]),
    "a lattice of ties": RNG.integers(0, 9, (700, 3)).astype(float),
    "tiny gaps far out": np.vstack([1e3 + RNG.normal(size=(300, 4)) * 1e-5, np.eye(4)]),
    "many dimensions": RNG.normal(size=(500, 30)),
}


def get_actual_and_expected_distances(result_df, ids, matrix):
    """Return each row's brute-force distances to its reported and its true nearest neighbours."""
    distance_matrix = pairwise_distances(matrix)
    k = min(5, len(ids) - 1)
    rows = np.array(collect_sorted_rows(result_df)).reshape(len(ids), k, 4)
    assert np.all(rows[:, :, 0] == ids[:, None])
    assert np.all(rows[:, :, 1] == np.arange(1, k + 1))
    neighbour_indices = np.searchsorted(ids, rows[:, :, 2])
    assert all(len(set(row)) == k for row in neighbour_indices)
    actual = np.take_along_axis(distance_matrix, neighbour_indices, axis=1)
    assert rows[:, :, 3] == pytest.approx(actual, abs=1e-8)
    return actual, np.sort(distance_matrix, axis=1)[:, :k]


@pytest.mark.parametrize("max_block_rows", [90, 5000])
@pytest.mark.parametrize("cloud", DATASETS)
def test_exact_search_matches_brute_force(spark, cloud, max_block_rows):
    matrix = DATASETS[cloud]
    result_df = nearest_neighbours(
        examples(spark, matrix), max_block_rows=max_block_rows
    )
    actual, expected = get_actual_and_expected_distances(
        result_df, np.arange(len(matrix)), matrix
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_approximate_search_stays_within_error_bound(spark):
    matrix = DATASETS["numbers and rare indicators"]
    effort = SearchEffort(slack=0.5)
    result_df = nearest_neighbours(
        examples(spark, matrix), effort=effort, max_block_rows=90
    )
    actual, expected = get_actual_and_expected_distances(
        result_df, np.arange(len(matrix)), matrix
    )
    assert np.all(actual <= (1 + effort.slack) * expected + 1e-8)
    assert np.mean(actual <= expected[:, -1:] + 1e-6) >= 0.9


def test_fraction_of_blocks_probed_decreases_as_card_dataset_grows(
    spark, medium, monkeypatch
):
    payments_df = clean(medium.table("card_transactions")).orderBy("card_txn_id")
    matrix = standardise(payments_df.drop("card_txn_id", "class").toPandas().to_numpy())
    probe_fractions = []
    original_visitors = neighbours._visitors

    def record_probe_fraction(routed_df):
        avg_probes, num_blocks = routed_df.selectExpr(
            "avg(size(routes))", "count(distinct block)"
        ).first()
        probe_fractions.append(avg_probes / num_blocks)
        return original_visitors(routed_df)

    monkeypatch.setattr(neighbours, "_visitors", record_probe_fraction)
    for sample in (matrix[::4], matrix):
        result_df = nearest_neighbours(
            examples(spark, sample), effort=APPROXIMATE, max_block_rows=100
        )
        actual, expected = get_actual_and_expected_distances(
            result_df, np.arange(len(sample)), sample
        )
        assert np.mean(actual <= expected[:, -1:] + 1e-6) >= 0.9
    assert probe_fractions[1] < 0.6 * probe_fractions[0]


@pytest.mark.parametrize("cloud", DATASETS)
def test_approximate_search_reaches_90_percent_recall(spark, cloud):
    matrix = DATASETS[cloud]
    result_df = nearest_neighbours(
        examples(spark, matrix), effort=APPROXIMATE, max_block_rows=90
    )
    actual, expected = get_actual_and_expected_distances(
        result_df, np.arange(len(matrix)), matrix
    )
    assert np.mean(actual <= expected[:, -1:] + 1e-6) >= 0.9


def test_tie_breaking_is_independent_of_partitioning(spark):
    input_df = examples(spark, DATASETS["a lattice of ties"])
    partitioned_dfs = input_df, input_df.repartition(3)
    expected_df, actual_df = (
        nearest_neighbours(df, max_block_rows=90) for df in partitioned_dfs
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


@pytest.mark.parametrize(("size", "pairs"), [(0, 0), (1, 0), (3, 6)])
def test_fewer_rows_than_neighbours(spark, size, pairs):
    assert nearest_neighbours(examples(spark, np.eye(size))).count() == pairs


def test_accepts_int_ids_and_float_or_double_features(spark):
    for data_type in ("double", "float"):
        df = spark.range(2).selectExpr(
            "int(id) AS row_id", f"array({data_type}(id)) AS features"
        )
        assert collect_sorted_rows(nearest_neighbours(df)) == [
            (0, 1, 1, 1.0),
            (1, 1, 0, 1.0),
        ]


def test_features_must_be_finite(spark):
    with pytest.raises(InputError, match="1 rows have a missing or infinite feature"):
        nearest_neighbours(examples(spark, [[1.0], [np.nan]]))


def test_exact_and_approximate_minority_neighbour_queries(spark, medium):
    ids, labels, matrix = collect_as_arrays(medium.examples("train"))
    minority = ids[labels == 1], standardise(matrix)[labels == 1]
    exact_df = preparation.minority_neighbours(spark, medium.folder)
    actual, expected = get_actual_and_expected_distances(exact_df, *minority)
    assert actual == pytest.approx(expected, abs=1e-8)
    approximate_df = preparation.approx_minority_neighbours(spark, medium.folder)
    actual, expected = get_actual_and_expected_distances(approximate_df, *minority)
    assert np.mean(actual <= expected[:, -1:] + 1e-6) >= 0.9
