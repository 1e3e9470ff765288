"""Binary classification metrics for fraud scores.

Metrics are computed from rows with ``class`` (0 or 1) and ``score``, separately for each group
defined by ``keys``. A row is predicted as fraud when its score is at least the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.columns import array_literal, explode_rows, ratio_or_zero
from tillwatch.operators.windows import running_sums
from tillwatch.runtime import broadcast_if_small, materialize

DEFAULT_THRESHOLD = 0.5
MODEL_KEYS = ("model_name",)
OUTCOMES = ("tp", "fp", "fn", "tn")

# Example case types selected for inspection, mapped to their (class, prediction).
CASES = {"true_positive": (1, 1), "false_positive": (0, 1), "false_negative": (1, 0)}


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Return the deduplicated score log rows with a binary label and a score in [0, 1]."""
    return log_df.filter(
        col("class").isin(0, 1) & col("score").between(0, 1)
    ).distinct()


def predicted_label(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 where the score is at least the threshold, otherwise 0."""
    return (col("score") >= threshold).cast("int")


def outcome_counts(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count true and false positives (tp, fp) and negatives (tn, fn) per group."""
    return scores_df.groupBy(*keys).agg(
        *_outcome_aggregates(col("class"), 1 - col("class"), threshold)
    )


def confusion_matrix(
    counts_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Unpivot outcome counts into four rows per group, including zero counts."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    rows = [
        {"class": label, "prediction": prediction, "row_count": col(name)}
        for name, (label, prediction) in cells.items()
    ]
    return counts_df.select(*keys, explode_rows(*rows))


def classification_report(
    counts_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages and accuracy.

    Takes outcome counts. A class absent from both labels and predictions gets no row and is
    excluded from the averages.
    """
    tp, fp, fn, tn = map(col, OUTCOMES)
    total = tp + fp + fn + tn

    def build_row(
        item: str, metrics: Sequence[Column], support: Column, include: Column | bool
    ) -> dict:
        metrics_by_name = dict(zip(("precision", "recall", "f1"), metrics))
        return {"item": item, **metrics_by_name, "support": support, "shown": include}

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        precision, recall = (
            ratio_or_zero(true_pos, true_pos + errors)
            for errors in (false_pos, false_neg)
        )
        return [precision, recall, _f1(true_pos, false_pos, false_neg)]

    legit = compute_metrics(tn, fn, fp)
    fraud = compute_metrics(tp, fp, fn)
    has_legit, has_fraud = tp < total, tn < total
    num_classes = has_legit.cast("int") + has_fraud.cast("int")
    macro_avg = [(a + b) / num_classes for a, b in zip(legit, fraud)]
    weighted_avg = [
        (a * (tn + fp) + b * (tp + fn)) / total for a, b in zip(legit, fraud)
    ]
    null_double = lit(None).cast("double")
    report = explode_rows(
        build_row("0", legit, tn + fp, has_legit),
        build_row("1", fraud, tp + fn, has_fraud),
        build_row(
            "accuracy", [null_double, null_double, (tp + tn) / total], total, True
        ),
        build_row("macro avg", macro_avg, total, True),
        build_row("weighted avg", weighted_avg, total, True),
    )
    return counts_df.select(*keys, report).filter("shown").drop("shown")


def calibration(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, bands: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate for each equal-width score band.

    Training on balanced classes inflates scores, so check calibration before treating them as
    probabilities.
    """
    band = least(floor(col("score") * bands), lit(bands - 1)).cast("int")
    return scores_df.groupBy(*keys, band.alias("band")).agg(
        F.count("*").alias("total_rows"),
        avg("score").alias("mean_score"),
        avg("class").alias("fraud_rate"),
    )


def threshold_sweep(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute cumulative counts per group, using each distinct score as a threshold.

    ``frauds`` and ``legit`` count rows with exactly that score, ``tp`` and ``fp`` count rows at or
    above it, and ``total_tp`` and ``total_fp`` are the group totals. ``point_no`` ranks the scores
    in descending order. All ranking metrics and curves are derived from this table.
    """
    points_df = scores_df.groupBy(*keys, "score").agg(
        count_if(col("class") == 1).alias("frauds"),
        count_if(col("class") == 0).alias("legit"),
    )
    sums = {"tp": col("frauds"), "fp": col("legit"), "point_no": lit(1)}
    return running_sums(points_df, keys, -col("score"), sums).drop("total_point_no")


def evaluate(
    sweep_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each group's row counts, outcome counts and F1 at the threshold, and ROC and PR AUC.

    ``auc_roc`` gives ties half weight and is null unless both classes are present. ``auc_pr`` is
    step-wise average precision, or 0 if there is no fraud; Spark ML's trapezoidal rule would give
    a higher value.
    """
    frauds, legit, tp, fp = map(col, ("frauds", "legit", "tp", "fp"))
    num_pairs = F.sum(frauds).cast("double") * F.sum(legit)
    summary_df = sweep_df.groupBy(*keys).agg(
        F.sum(frauds + legit).alias("total_rows"),
        F.sum(frauds).alias("fraud_count"),
        *_outcome_aggregates(frauds, legit, threshold),
        try_divide(F.sum(legit * (tp - frauds / 2)), num_pairs).alias("auc_roc"),
        ratio_or_zero(F.sum(frauds * (tp / (tp + fp))), F.sum(frauds)).alias("auc_pr"),
    )
    return summary_df.withColumn("f1", _f1(tp, fp, col("fn")))


def evaluate_scores(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build a threshold sweep from the scores and run :func:`evaluate` on it."""
    return evaluate(threshold_sweep(scores_df, keys), keys, threshold)


def evaluate_thresholds(
    scores_df: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Run :func:`evaluate` per ``threshold`` on one sweep, adding ``precision`` and ``recall``."""
    threshold_col = explode(array_literal(sorted(set(thresholds)), "double"))
    sweep_df = threshold_sweep(scores_df, keys).withColumn("threshold", threshold_col)
    tp, fp, fn, _ = map(col, OUTCOMES)
    metrics = {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
    }
    return evaluate(sweep_df, [*keys, "threshold"], col("threshold")).withColumns(
        metrics
    )


def precision_recall_curve(
    sweep_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the precision-recall curve, starting at point 0 with precision 1 and recall 0."""
    tp = col("tp")
    fp = col("fp")
    is_origin = col("point_no") == 0
    recall = coalesce(try_divide(tp, "total_tp"), lit(1.0))
    return _with_origin(sweep_df, keys).select(
        *keys,
        "point_no",
        "threshold",
        when(is_origin, 1.0).otherwise(tp / (tp + fp)).alias("precision"),
        when(is_origin, 0.0).otherwise(recall).alias("recall"),
    )


def roc_curve(sweep_df: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return the ROC curve, starting at point 0 with no positive predictions."""
    rates = {"tpr": try_divide("tp", "total_tp"), "fpr": try_divide("fp", "total_fp")}
    return _with_origin(sweep_df, keys).withColumns(rates).drop("total_tp", "total_fp")


def best_f1_threshold(
    sweep_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the threshold that maximises F1, along with the F1 at the default threshold.

    Ties are broken by the higher threshold.
    """
    score = col("score")
    points_df = sweep_df.withColumn("fn", col("total_tp") - col("tp"))
    points_df = points_df.withColumn("f1", _f1(col("tp"), col("fp"), col("fn")))
    default_f1 = min_by("f1", when(score >= DEFAULT_THRESHOLD, score))
    best_df = points_df.groupBy(*keys).agg(
        F.max(struct("f1", score.alias("threshold"), "tp", "fp", "fn")).alias("best"),
        coalesce(default_f1, lit(0.0)).alias("default_f1"),
    )
    best_cols = [f"best.{name}" for name in ("threshold", "tp", "fp", "fn", "f1")]
    return best_df.select(*keys, *best_cols, "default_f1")


def median_threshold(
    sweep_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the exact median score as the threshold, with the number of rows it flags."""
    flagged = col("tp") + col("fp")
    total = col("total_tp") + col("total_fp")
    median_bounds_df = sweep_df.groupBy(*keys).agg(
        F.max(when(2 * flagged >= total, col("score"))).alias("upper"),
        F.max(when(2 * flagged > total, col("score"))).alias("lower"),
        F.min(when(2 * flagged >= total, flagged)).alias("from_upper"),
        F.min(when(2 * flagged > total, flagged)).alias("from_lower"),
        F.max(total).alias("total_rows"),
    )
    median = (col("lower") + col("upper")) / 2
    count = when(median > col("lower"), col("from_upper")).otherwise(col("from_lower"))
    return median_bounds_df.select(
        *keys, median.alias("threshold"), count.alias("predicted_frauds"), "total_rows"
    )


def example_cases(
    scores_df: DataFrame, id_col: str, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Select one true positive, false positive and false negative at the median threshold.

    Each case is the matching row with the smallest id. If no row matches, falls back to the first
    row of that class and sets ``is_fallback``. If the class is absent, the case is omitted.
    """
    medians_df = median_threshold(threshold_sweep(scores_df, keys), keys).select(
        *keys, "threshold"
    )
    predictions_df = scores_df.join(
        broadcast_if_small(materialize(medians_df)), list(keys)
    ).withColumn("prediction", predicted_label(col("threshold")))
    first_rows_df = predictions_df.groupBy(
        *keys, "threshold", "class", "prediction"
    ).agg(F.min(id_col).alias(id_col), min_by("score", id_col).alias("score"))
    case_specs = [
        {
            "case_name": name,
            "case_class": label,
            "is_fallback": col("prediction") != prediction,
        }
        for name, (label, prediction) in CASES.items()
    ]
    detail_cols = [id_col, "class", "prediction", "score", "threshold"]
    return (
        first_rows_df.select("*", explode_rows(*case_specs))
        .filter(col("class") == col("case_class"))
        .groupBy(*keys, "case_name")
        .agg(F.min(struct("is_fallback", *detail_cols)).alias("case"))
        .select(
            *keys,
            "case_name",
            *[f"case.{name}" for name in (*detail_cols, "is_fallback")],
        )
    )


def fold_summary(folds_df: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the mean and population standard deviation of ``auc_pr`` and ``f1`` across folds.

    Expects one row per group and fold.
    """
    metrics_df = folds_df.unpivot(list(keys), ["auc_pr", "f1"], "metric", "value")
    summary_df = metrics_df.groupBy(*keys, "metric").agg(
        F.count("*").cast("int").alias("fold_count"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("std"),
    )
    formatted = [
        col(name).cast("decimal(5,4)").cast("string") for name in ("mean", "std")
    ]
    return summary_df.withColumn("summary", concat_ws(" ± ", *formatted))


def evaluate_folds(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run :func:`evaluate` per ``fold``, excluding rows with a null fold."""
    return evaluate_scores(
        scores_df.filter(col("fold").isNotNull()), [*keys, "fold"], threshold
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def _outcome_aggregates(
    frauds: Column, legit: Column, threshold: Column | float
) -> list[Column]:
    flagged = predicted_label(threshold)
    terms = (
        frauds * flagged,
        legit * flagged,
        frauds * (1 - flagged),
        legit * (1 - flagged),
    )
    return [F.sum(term).alias(name) for name, term in zip(OUTCOMES, terms)]


def _with_origin(sweep_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sweep's points with their ``threshold``, adding an origin (point 0) per group."""
    point = struct("point_no", col("score").alias("threshold"), "tp", "fp")
    zero = lit(0).cast("bigint")
    null_double = lit(None).cast("double")
    origin = struct(
        zero.alias("point_no"),
        null_double.alias("threshold"),
        zero.alias("tp"),
        zero.alias("fp"),
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    return sweep_df.select(*keys, "total_tp", "total_fp", inline(points))
