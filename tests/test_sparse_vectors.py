import numpy as np
import pytest

from tests.support import examples, fit_logistic_newton, standardise
from tillwatch.models import learners
from tillwatch.models.learners import LogisticLearner, default_feature_names


def test_large_logistic_fit_converges_to_optimum_on_sparse_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    indicators = np.eye(21)[rng.integers(0, 21, 2000), 1:]
    matrix = standardise(np.hstack([rng.normal(size=(2000, 2)), indicators]))
    labels = (matrix[:, 0] + matrix[:, 5] / 3 > 1 + 2 * rng.normal(size=2000)).astype(
        int
    )
    train_df = examples(spark, matrix, labels)
    stored_value_counts = []
    original_fit = learners.LogisticRegression.fit

    def record_stored_value_counts(estimator, df):
        stored_value_counts.extend(len(row["features"].values) for row in df.collect())
        return original_fit(estimator, df)

    monkeypatch.setattr(learners, "_CROWDED_TASK_VALUES", 20_000)
    monkeypatch.setattr(learners.LogisticRegression, "fit", record_stored_value_counts)
    model = LogisticLearner().fit(train_df, default_feature_names(train_df))
    assert (len(stored_value_counts), max(stored_value_counts)) == (2000, 3)
    optimum = fit_logistic_newton(matrix, labels)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        list(optimum), abs=5e-4
    )
