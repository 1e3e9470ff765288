"""Compare models on their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import metrics
from tillwatch.operators.geo import geolocate
from tillwatch.operators.ranking import mark_best
from tillwatch.runtime import run_concurrently, materialize
from tillwatch.sources import schemas
from tillwatch.sources.tables import log_table, read_table, write_tables


def run(
    spark: SparkSession,
    scores: str,
    report: str,
    threshold: float = metrics.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write each model's diagnostics and curves, and return ``run_summary`` with the best flagged.

    The best model has the highest average precision. Ties are broken by ascending model name.
    """
    score_log = metrics.filter_valid_scores(
        read_table(spark, scores, schemas.SCORE_LOG)
    )
    score_log = materialize(score_log.drop("txn_id"))
    sweep, fold_metrics = run_concurrently(
        spark,
        lambda: materialize(metrics.threshold_sweep(score_log)),
        lambda: metrics.evaluate_folds(score_log, threshold=threshold),
    )
    results = metrics.evaluate(sweep, threshold=threshold)
    results = materialize(mark_best(results, "auc_pr", "model_name"))
    rounded_metrics = [
        F.round(name, 4).alias(name) for name in ("auc_roc", "auc_pr", "f1")
    ]
    tables = {
        "confusion_matrix": metrics.confusion_matrix(results),
        "classification_report": metrics.classification_report(results),
        "precision_recall_curve": metrics.precision_recall_curve(sweep),
        "roc_curve": metrics.roc_curve(sweep),
        "fold_summary": metrics.fold_summary(fold_metrics),
        "run_summary": results.select(
            "model_name", "total_rows", *rounded_metrics, "is_best"
        ),
    }
    summary = write_tables(tables, report)["run_summary"]
    log_table("model comparison", summary)
    return summary


def metrics_by_country(
    scores: DataFrame, purchases: DataFrame, ip_ranges: DataFrame
) -> DataFrame:
    """Evaluate each model per country. Scores with no matching purchase fall under 'Unknown'."""
    addresses = purchases.select("txn_id", "ip_address").dropDuplicates(["txn_id"])
    geolocated = geolocate(scores.join(addresses, "txn_id", "left"), ip_ranges)
    keys = ["model_name", "country"]
    return metrics.evaluate_scores(
        materialize(geolocated.select(*keys, "class", "score")), keys
    )
