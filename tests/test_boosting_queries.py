"""Tests for queries that fit boosted trees, using all rows and folds but fewer trees."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import collect_labels_and_scores, roc_auc
from tillwatch.models.learners import BoostedLearner
from tillwatch.queries import jobs

FULL_SIZE_LEARNER = BoostedLearner(500, 6, 0.05, 20, 0.8, seed=42)


@pytest.fixture
def requested(monkeypatch):
    """Record the learners a query requests and fit each with only ten trees."""
    learners, original_fit = [], BoostedLearner.fit

    def fit_with_fewer_trees(learner, *args):
        learners.append(learner)
        return original_fit(replace(learner, trees=10), *args)

    monkeypatch.setattr(BoostedLearner, "fit", fit_with_fewer_trees)
    return learners


def test_card_fraud_job(spark, medium, requested):
    test_df = jobs.card_fraud_job(spark, medium.folder).where("split = 'test'")
    assert requested == [FULL_SIZE_LEARNER]
    assert roc_auc(*collect_labels_and_scores(test_df)) >= 0.8


def test_training_job(spark, medium, requested):
    summary = jobs.training_job(spark, medium.folder).toPandas().set_index("model_name")
    assert requested == [FULL_SIZE_LEARNER] * 6
    assert summary.auc_roc.min() >= 0.65
    assert summary.auc_pr["boosted"] >= 0.45
    assert summary.index[summary.is_best].item() == summary.auc_pr.idxmax()


def test_end_to_end_job(spark, medium, requested):
    test_df = jobs.end_to_end_job(spark, medium.folder).where("split = 'test'")
    assert requested == [FULL_SIZE_LEARNER] * 6
    assert roc_auc(*collect_labels_and_scores(test_df)) >= 0.7
    predictions = test_df.toPandas()
    margins = np.log(predictions.score / (1 - predictions.score))
    assert (
        np.abs(predictions.base_value + predictions.contribution_sum - margins).max()
        < 1e-6
    )
