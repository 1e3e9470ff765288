"""Histogram-based approximate ranking metrics for score logs too large to sort.

Bins have equal width on the log-odds scale, giving finer resolution near 0 and 1. Only the
ordering within a bin is lost, so every estimate has an error bound. Groups whose bound exceeds the
tolerance, because their scores are concentrated in a few bins, fall back to exact evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    log,
    max_by,
    rint,
    try_divide,
    when,
)

from tillwatch.functions.columns import ratio_or_zero
from tillwatch.operators import metrics
from tillwatch.runtime import broadcast_if_small, materialize

# Together these allow about 113,000 bins per group.
_BINS_PER_LOG_ODDS = 2048
_MIN_ODDS = 1e-12

_RESULT_COLUMNS = ("total_rows", "fraud_count", "auc_roc", "auc_pr", "median_score")


def approximate_ranking_metrics(
    scores_df: DataFrame,
    keys: Sequence[str] = metrics.MODEL_KEYS,
    max_auc_error: float = 0.005,
    max_rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact counts and approximate ROC AUC, PR AUC and median score per group.

    Both AUCs are accurate to ``max_auc_error``, and the median's rank to ``max_rank_error``.
    """
    estimates_df = materialize(_estimate_binned_metrics(scores_df, keys))
    within_tolerance = (col("area_bound") <= max_auc_error) & (
        col("rank_bound") <= max_rank_error
    )
    accepted_df = estimates_df.filter(within_tolerance).select(*keys, *_RESULT_COLUMNS)
    fallback_keys_df = estimates_df.filter(~within_tolerance).select(*keys)
    if fallback_keys_df.isEmpty():
        return accepted_df

    fallback_df = scores_df.join(
        broadcast_if_small(fallback_keys_df), list(keys), "left_semi"
    )
    sweep_df = materialize(metrics.threshold_sweep(fallback_df, keys))
    medians_df = metrics.median_threshold(sweep_df, keys).select(
        *keys, col("threshold").alias("median_score")
    )
    exact_df = metrics.evaluate(sweep_df, keys).join(medians_df, list(keys))
    return accepted_df.unionByName(exact_df.select(*keys, *_RESULT_COLUMNS))


def _estimate_binned_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate metrics by treating the scores in each bin as tied, with worst-case error bounds."""
    score = col("score")
    log_odds = log((score + _MIN_ODDS) / (1 - score + _MIN_ODDS))
    bins_df = scores_df.groupBy(
        *keys, rint(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
    ).agg(
        count_if(col("class") == 1).alias("frauds"),
        count_if(col("class") == 0).alias("legit"),
        F.max(score).alias("score"),
        (F.min(score) < F.max(score)).cast("double").alias("mixed"),
    )
    frauds = col("frauds")
    legit = col("legit")
    has_mixed_scores = col("mixed")
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(desc("bin")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = bins_df.withColumns(
        {
            "tp": F.sum(frauds).over(cumulative_window),
            "fp": F.sum(legit).over(cumulative_window),
            "size": F.sum(frauds + legit).over(group_window),
        }
    )

    tp = col("tp")
    fp = col("fp")
    group_size = col("size")
    pair_count = F.sum(frauds).cast("double") * F.sum(legit)
    best_precision = ratio_or_zero(tp, tp + fp - legit)
    worst_precision = (tp - frauds + 1) / (tp - frauds + 1 + fp)
    roc_bound = ratio_or_zero(F.sum(has_mixed_scores * frauds * legit / 2), pair_count)
    precision_gap = has_mixed_scores * (best_precision - worst_precision)
    pr_bound = ratio_or_zero(F.sum(frauds * precision_gap), F.sum(frauds))
    lower_half_score = when(2 * (tp + fp) >= group_size, score)
    return cumulative_df.groupBy(*keys).agg(
        F.max(group_size).alias("total_rows"),
        F.sum(frauds).alias("fraud_count"),
        try_divide(F.sum(legit * (tp - frauds / 2)), pair_count).alias("auc_roc"),
        ratio_or_zero(F.sum(frauds * (tp / (tp + fp))), F.sum(frauds)).alias("auc_pr"),
        F.max(lower_half_score).alias("median_score"),
        greatest(roc_bound, pr_bound).alias("area_bound"),
        max_by(
            has_mixed_scores * (frauds + legit - 1) / group_size, lower_half_score
        ).alias("rank_bound"),
    )
