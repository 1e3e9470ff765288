import numpy as np
import pytest

from tests.support import collect_as_arrays, examples, make_df, standardise
from tillwatch.errors import InputError
from tillwatch.operators.scaling import Scaler


def test_population_stddev_is_numerically_stable_for_large_means(spark):
    matrix = np.random.default_rng(5).normal([0, 1e6, -3], [1, 2, 1e-4], (200, 3))
    df = examples(spark, matrix)
    assert collect_as_arrays(Scaler.fit(df).transform(df))[2] == pytest.approx(
        standardise(matrix), abs=1e-8
    )


def test_constant_feature_is_centred_but_not_scaled(spark):
    scaler = Scaler.fit(examples(spark, [[0.1]] * 7))
    assert collect_as_arrays(scaler.transform(examples(spark, [[0.1], [2.1]])))[
        2
    ].tolist() == [[0], [2]]


def test_save_load_round_trip_is_lossless(spark, tmp_path):
    scaler = Scaler.fit(examples(spark, [[1, 0.3], [2, 0.7], [4, 0.9]]))
    scaler.save(spark, tmp_path / "new" / "folder")
    assert Scaler.load(spark, tmp_path / "new" / "folder") == scaler


@pytest.mark.parametrize(
    ("vectors", "message"),
    [
        ([], "no training rows"),
        ([[1.0], [1.0, 2.0]], "number of features"),
        ([[1.0, 2.0], [1.0, np.inf]], "feature 1 has missing or infinite values"),
    ],
)
def test_fit_raises_descriptive_error_on_invalid_input(spark, vectors, message):
    with pytest.raises(InputError, match=message):
        Scaler.fit(
            make_df(spark, "features array<double>", *[(vector,) for vector in vectors])
        )
