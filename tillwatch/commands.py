"""Jobs exposed as CLI commands.

A command is a function that takes a SparkSession and input/output paths. Most jobs already have
that signature; the wrappers here load the inputs for the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillwatch.errors import InputError
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import BoostedLearner
from tillwatch.models.splits import DatasetSplits
from tillwatch.operators.geo import CountryLookup
from tillwatch.operators.metrics import DEFAULT_THRESHOLD
from tillwatch.plans import (
    backtest,
    card_fraud,
    comparison,
    end_to_end,
    evaluation,
    experiments,
    explain,
    geo_table,
    indicator_table,
    ingest,
    preprocess,
    reports,
    scoring,
    training,
)
from tillwatch.plans.current_tables import CurrentPurchases, CurrentVelocities
from tillwatch.plans.training import TrainingSettings
from tillwatch.sources import schemas
from tillwatch.sources.tables import read_feature_names, read_table
from tillwatch.streaming import (
    alerts,
    country_stats,
    csv_ingest,
    enrichment,
    hourly_rates,
    velocities,
)
from tillwatch.streaming.streams import read_parquet_stream, read_text_stream


def cross_validate(
    spark: SparkSession,
    data: str,
    report: str,
    feature_names: str | None = None,
    learner: str = "boosted",
    oversample: bool = True,
    settings: TrainingSettings = TrainingSettings(),
) -> None:
    """Cross-validate a learner, oversampling within each fold to avoid data leakage."""
    if learner not in settings.learners:
        raise InputError(f"the learner must be one of {', '.join(settings.learners)}")
    splits = DatasetSplits.load(spark, data, feature_names)
    estimator = settings.learners[learner]
    experiments.cross_validate(
        splits, report, estimator, oversample, settings.folds, settings.seed
    )


def tune(
    spark: SparkSession,
    data: str,
    model: str,
    feature_names: str | None = None,
    settings: BoostedLearner = experiments.TUNING_BASE,
) -> None:
    """Tune the depth and learning rate of the boosted trees and save the best model."""
    experiments.tune_boosted(
        DatasetSplits.load(spark, data, feature_names), model, settings
    )


def merge_updates(
    spark: SparkSession, purchases: str, updates: str, ip_ranges: str, table: str
) -> None:
    """Merge updates into the country-enriched purchases table, creating it if needed."""
    lookup = CountryLookup.build(read_table(spark, ip_ranges, schemas.IP_RANGES))
    target_table = CurrentPurchases(spark, table, lookup)
    target_table.start(read_table(spark, purchases, schemas.PURCHASES))
    target_table.merge(read_table(spark, updates, schemas.PURCHASE_UPDATES))


def refresh_velocities(
    spark: SparkSession, purchases: str, updates: str, table: str
) -> None:
    """Refresh the 24-hour velocity table, creating it if needed."""
    target_table = CurrentVelocities(spark, table)
    target_table.start(read_table(spark, purchases, schemas.PURCHASES))
    target_table.refresh(read_table(spark, updates, schemas.PURCHASE_UPDATES))


def stream_ingest(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> None:
    """Ingest purchase CSV files as they arrive in the landing directory."""
    csv_ingest.start(read_text_stream(spark, landing), output, every).awaitTermination()


def stream_enrich(
    spark: SparkSession,
    landing: str,
    ip_ranges: str,
    output: str,
    every: str | None = None,
) -> None:
    """Enrich a stream of purchases with country and time features."""
    purchases_df = read_parquet_stream(spark, landing, schemas.PURCHASES)
    ip_ranges_df = read_table(spark, ip_ranges, schemas.IP_RANGES)
    enrichment.start(purchases_df, ip_ranges_df, output, every).awaitTermination()


def stream_velocities(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> None:
    """Maintain 24-hour velocities from a stream of purchases."""
    purchases_df = read_parquet_stream(spark, landing, schemas.PURCHASES)
    velocities.start(purchases_df, output, every).awaitTermination()


def stream_hourly_rates(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> None:
    """Maintain fraud rates by hour and channel from a stream of purchases."""
    purchases_df = read_parquet_stream(spark, landing, schemas.PURCHASES)
    hourly_rates.start(purchases_df, output, every).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    landing: str,
    model: str,
    feature_names: str,
    output: str,
    every: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Score a stream of preprocessed rows and emit fraud alerts."""
    fraud_model = FraudModel.load(
        spark, model, read_feature_names(spark, feature_names)
    )
    examples_df = read_parquet_stream(spark, landing, schemas.EXAMPLES)
    alerts.start(examples_df, fraud_model, output, every, threshold).awaitTermination()


def stream_country_stats(
    spark: SparkSession,
    purchases: str,
    landing: str,
    ip_ranges: str,
    output: str,
    every: str | None = None,
) -> None:
    """Maintain fraud statistics by country from a stream of purchase updates."""
    country_stats.start(
        read_table(spark, purchases, schemas.PURCHASES),
        read_parquet_stream(spark, landing, schemas.PURCHASE_UPDATES),
        read_table(spark, ip_ranges, schemas.IP_RANGES),
        output,
        every,
    ).awaitTermination()


COMMANDS: dict[str, Callable] = {
    "ingest-purchases": ingest.ingest_purchases,
    "ingest-ip-ranges": ingest.ingest_ip_ranges,
    "ingest-inferred": ingest.ingest_inferred,
    "build-geo-table": geo_table.run,
    "encode": indicator_table.run,
    "explore": reports.write_exploratory_report,
    "report-features": reports.write_feature_report,
    "preprocess": preprocess.run,
    "train": training.run,
    "explain": explain.run,
    "run-all": end_to_end.run,
    "cross-validate": cross_validate,
    "tune": tune,
    "train-cards": card_fraud.run,
    "compare-models": comparison.run,
    "evaluate": evaluation.run,
    "backtest": backtest.run,
    "score": scoring.score_purchases,
    "score-new": scoring.score_new_purchases,
    "grade-countries": scoring.assign_country_tiers,
    "merge-updates": merge_updates,
    "refresh-velocities": refresh_velocities,
    "stream-ingest": stream_ingest,
    "stream-enrich": stream_enrich,
    "stream-velocities": stream_velocities,
    "stream-hourly-rates": stream_hourly_rates,
    "stream-alerts": stream_alerts,
    "stream-country-stats": stream_country_stats,
}
