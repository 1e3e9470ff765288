"""Evaluate saved models on labelled data at the given decision thresholds, without refitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import InputError
from tillwatch.frames import union_with_label
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.splits import DatasetSplits
from tillwatch.operators import metrics
from tillwatch.runtime import materialize
from tillwatch.sources.tables import log_table, write_table, write_tables

_GROUP_KEYS = ("model_name", "threshold")


def run(
    spark: SparkSession,
    model: str | Mapping[str, str],
    data: str,
    report: str,
    feature_names: str | None = None,
    thresholds: Sequence[float] = (metrics.DEFAULT_THRESHOLD,),
) -> DataFrame:
    """Score the test set with each saved model and compute metrics at each threshold.

    ``model`` is a path, or a mapping of model names to paths. See :meth:`DatasetSplits.load` for
    ``data`` and ``feature_names``. Writes ``metrics``, ``confusion_matrix`` and
    ``classification_report`` to ``report``, keyed by model and threshold, and returns ``metrics``.
    """
    if not thresholds or not all(0 <= threshold <= 1 for threshold in thresholds):
        raise InputError(
            f"thresholds must lie between 0 and 1, but are {list(thresholds)}"
        )
    splits = DatasetSplits.load(spark, data, feature_names)

    def score_test_set(path: str) -> DataFrame:
        saved_model = FraudModel.load(spark, path, splits.feature_names)
        return saved_model.for_rows_scaled_by(splits.scaler).score(splits.test)

    model_paths = model if isinstance(model, Mapping) else {str(model): model}
    scores = {name: score_test_set(path) for name, path in model_paths.items()}
    all_scores = materialize(union_with_label(scores, "model_name", "class", "score"))
    metric_cols = (*metrics.OUTCOMES, "precision", "recall", "f1", "auc_roc", "auc_pr")
    results = metrics.evaluate_thresholds(all_scores, thresholds).select(
        *_GROUP_KEYS, *metric_cols
    )
    results = write_table(results, report, "metrics")
    detail_tables = {
        "confusion_matrix": metrics.confusion_matrix(results, _GROUP_KEYS),
        "classification_report": metrics.classification_report(results, _GROUP_KEYS),
    }
    write_tables(detail_tables, report)
    log_table("evaluation", results)
    return results
