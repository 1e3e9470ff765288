"""Model evaluation queries over logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import metrics
from tillwatch.operators.approximate_metrics import approximate_ranking_metrics
from tillwatch.plans import comparison
from tillwatch.queries.warehouse import Warehouse


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's confusion matrix at the default threshold."""
    return metrics.confusion_matrix(
        metrics.outcome_counts(Warehouse(spark, sf_dir).scores())
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.classification_report(
        metrics.outcome_counts(Warehouse(spark, sf_dir).scores())
    )


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed fraud rate in ten score bins."""
    return metrics.calibration(Warehouse(spark, sf_dir).scores())


def precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every point on each model's precision-recall curve."""
    return metrics.precision_recall_curve(_load_threshold_sweep(spark, sf_dir))


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return metrics.roc_curve(_load_threshold_sweep(spark, sf_dir))


def cv_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's cross-validation mean and stddev of average precision and F1."""
    return metrics.fold_summary(
        metrics.evaluate_folds(Warehouse(spark, sf_dir).scores("fold"))
    )


def median_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's median score and the number of purchases flagged at that threshold."""
    return metrics.median_threshold(_load_threshold_sweep(spark, sf_dir))


def best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each model."""
    return metrics.best_f1_threshold(_load_threshold_sweep(spark, sf_dir))


def example_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an example true positive, false positive and false negative for each model."""
    return metrics.example_cases(Warehouse(spark, sf_dir).scores(), "txn_id")


def model_metrics_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's ROC AUC and average precision per country."""
    warehouse = Warehouse(spark, sf_dir)
    results = comparison.metrics_by_country(
        warehouse.scores(),
        warehouse.table("shop_transactions"),
        warehouse.table("ip_ranges"),
    )
    return results.select(
        "model_name", "country", "total_rows", "fraud_count", "auc_roc", "auc_pr"
    )


def approx_ranking_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC, average precision and median score without sorting."""
    return approximate_ranking_metrics(Warehouse(spark, sf_dir).scores())


def _load_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.threshold_sweep(Warehouse(spark, sf_dir).scores())
