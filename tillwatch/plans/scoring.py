"""Assign model fraud scores or country risk tiers to raw purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.frames import create_small_df
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators import fraud_rates, rules, updates
from tillwatch.operators.cleaning import Cleaner, drop_rows_with_nulls, normalize_types
from tillwatch.operators.features import FeatureLayout, add_numeric_features
from tillwatch.operators.geo import geolocate
from tillwatch.operators.metrics import DEFAULT_THRESHOLD
from tillwatch.plans import geo_table
from tillwatch.plans.ingest import load_ip_ranges, load_purchases
from tillwatch.runtime import materialize
from tillwatch.sources import files
from tillwatch.sources.schemas import require_columns
from tillwatch.sources.tables import log_table, write_table

_SCORES_TABLE = "scored_purchases"


def score_purchases(
    spark: SparkSession,
    purchases: str,
    ip_ranges: str,
    model: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    fill_values: str | None = None,
) -> DataFrame:
    """Clean and geolocate purchases, build the model's features, and write ``scored_purchases``.

    No ``class`` column is required. Missing values are imputed from the batch itself or, better for
    small batches, with the values that preprocessing saved in the ``fill_values`` directory.
    """
    fraud_model = FraudModel.load(spark, model)
    cleaner = None if fill_values is None else Cleaner.load(spark, fill_values)
    geolocated = geo_table.build(
        spark, purchases, ip_ranges, output, None, cleaner
    ).rows
    scored = _score_features(fraud_model, add_numeric_features(geolocated), threshold)
    return write_table(
        scored.select("txn_id", "country", "score", "prediction"), output, _SCORES_TABLE
    )


def score_new_purchases(
    spark: SparkSession,
    history: str,
    arrivals: str,
    ip_ranges: str,
    model: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    fill_values: str | None = None,
) -> DataFrame:
    """Score purchases in ``arrivals`` but not in ``history``, computing velocities across both.

    Only the latest version of each purchase is used. Missing values are imputed with the values
    saved in the ``fill_values`` directory; if omitted, they are fitted on the history and saved to
    ``output`` for later runs. The history is scanned, but only purchases by the same accounts
    around the same dates are shuffled. ``scored_purchases`` is overwritten, and ``scoring_report``
    records how many new purchases were dropped as incomplete.
    """
    fraud_model = FraudModel.load(spark, model)
    history_df = load_purchases(
        spark, history, files.join(output, "history"), None
    ).drop("class")
    incoming_df = load_purchases(spark, arrivals, output, None).drop("class")
    require_columns(history_df.columns, ["txn_id"], str(history))
    require_columns(incoming_df.columns, ["txn_id"], str(arrivals))
    if fill_values is None:
        Cleaner.fit(history_df).save(spark, output)
    cleaner = Cleaner.load(spark, fill_values or output)

    new_purchases = materialize(updates.find_new_purchases(incoming_df, history_df))
    cleaned = materialize(cleaner.clean(new_purchases))
    timeline = drop_rows_with_nulls(cleaner.fill(normalize_types(history_df))).select(
        *updates.TIMELINE_COLUMNS
    )
    nearby_history = (
        updates.find_rows_near_changes(timeline, cleaned)
        .select(*updates.TIMELINE_COLUMNS)
        .distinct()
    )
    combined = cleaned.withColumn("_is_new", lit(True)).unionByName(
        nearby_history, allowMissingColumns=True
    )
    features_df = add_numeric_features(materialize(combined)).filter("_is_new")
    geolocated = geolocate(features_df, load_ip_ranges(spark, ip_ranges, output))
    output_cols = (
        "txn_id",
        "purchase_value",
        "age",
        "country",
        "txn_count_24h",
        "score",
        "prediction",
    )
    scored = write_table(
        _score_features(fraud_model, geolocated, threshold).select(*output_cols),
        output,
        _SCORES_TABLE,
    )

    counts = [
        (
            new_count := new_purchases.count(),
            scored_count := cleaned.count(),
            new_count - scored_count,
        )
    ]
    report = create_small_df(
        spark, counts, "new_purchases bigint, scored bigint, dropped bigint"
    )
    log_table("scoring_report", write_table(report, output, "scoring_report"))
    return scored


def assign_country_tiers(
    spark: SparkSession,
    purchases: str,
    ip_ranges: str,
    output: str,
    min_transactions: int = fraud_rates.MIN_TRANSACTIONS,
) -> DataFrame:
    """Write the ``country_tiers`` table and return every purchase with its country's risk tier."""
    required_cols = ["txn_id", "ip_address", "class"]
    raw_df = load_purchases(spark, purchases, output)
    require_columns(raw_df.columns, required_cols, str(purchases))
    geolocated = geolocate(
        raw_df.select(required_cols).distinct(),
        load_ip_ranges(spark, ip_ranges, output),
    )
    geolocated = materialize(geolocated.drop("ip_address"))
    tiers = rules.country_tiers(fraud_rates.by_country(geolocated), min_transactions)
    stored = write_table(tiers, output, "country_tiers")
    return rules.add_country_tier(geolocated.drop("class"), stored)


def _score_features(
    model: FraudModel, features_df: DataFrame, threshold: float
) -> DataFrame:
    layout = FeatureLayout.covering(model.feature_names, features_df.columns)
    return model.score(layout.add_vector(features_df, model.feature_names), threshold)
