"""Entry points that run a full job against a warehouse directory and return its main output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.frames import union_with_label
from tillwatch.operators.features import NUMERIC_FEATURES
from tillwatch.operators.geo import CountryLookup
from tillwatch.plans import (
    backtest,
    card_fraud,
    comparison,
    end_to_end,
    evaluation,
    explain,
    geo_table,
    indicator_table,
    preprocess,
    reports,
    scoring,
    training,
)
from tillwatch.plans.current_tables import CurrentPurchases, CurrentVelocities
from tillwatch.queries.warehouse import Warehouse
from tillwatch.runtime import create_scratch_dir


def preprocess_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the splits and return their standardised numeric features; synthetic rows have no ID."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    splits = preprocess.run(spark, *inputs, create_scratch_dir(spark, "preprocess"))
    split_dfs = {"train": splits.train, "test": splits.test}
    numeric_cols = [
        col("features")[i].alias(name) for i, name in enumerate(NUMERIC_FEATURES)
    ]
    combined_df = union_with_label(split_dfs, "split", "row_id", "class", "features")
    return combined_df.select(
        col("row_id").alias("txn_id"), "class", "split", *numeric_cols
    )


def training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both classifiers on the prepared rows and return test and cross-validation metrics."""
    warehouse = Warehouse(spark, sf_dir)
    model_dir = create_scratch_dir(spark, "models")
    return training.run(
        spark,
        warehouse.location("model_rows"),
        model_dir,
        warehouse.location("model_features"),
    )


def explain_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved tree model's top features, gain importances and three example cases."""
    table_path = Warehouse(spark, sf_dir).location
    report_dir = create_scratch_dir(spark, "explain")
    return explain.run(
        spark,
        table_path("tree_nodes"),
        table_path("model_rows"),
        report_dir,
        table_path("model_features"),
    )


def end_to_end_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train models from the raw inputs and score every cleaned purchase with the best one."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    return end_to_end.run(spark, *inputs, create_scratch_dir(spark, "end-to-end"))


def eda_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the EDA report and return fraud metrics overall, by category and for top countries."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    return reports.write_exploratory_report(
        spark, *inputs, create_scratch_dir(spark, "exploration")
    )


def feature_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feature report and return fraud metrics by hour, weekday, velocity and split."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    return reports.write_feature_report(
        spark, *inputs, create_scratch_dir(spark, "feature-report")
    )


def model_comparison_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare models using their logged scores and flag the best one."""
    scores_path = Warehouse(spark, sf_dir).location("model_scores")
    return comparison.run(spark, scores_path, create_scratch_dir(spark, "comparison"))


def batch_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every cleaned purchase with the saved tree model."""
    warehouse = Warehouse(spark, sf_dir)
    output_dir = create_scratch_dir(spark, "scoring")
    return scoring.score_purchases(
        spark, *warehouse.shop_inputs(), warehouse.location("tree_nodes"), output_dir
    )


def incremental_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score new purchases in the updates with the tree model, imputing from historical data."""
    tables = ("shop_transactions", "shop_updates", "ip_ranges", "tree_nodes")
    inputs = map(Warehouse(spark, sf_dir).location, tables)
    return scoring.score_new_purchases(
        spark, *inputs, create_scratch_dir(spark, "new-scores")
    )


def model_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both saved models on the test split at thresholds 0.3, 0.5 and 0.7."""
    table_path = Warehouse(spark, sf_dir).location
    report_dir = create_scratch_dir(spark, "evaluation")
    model_paths = {
        "boosted": table_path("tree_nodes"),
        "logistic": table_path("linear_terms"),
    }
    rows_path = table_path("model_rows")
    names_path = table_path("model_features")
    return evaluation.run(
        spark,
        model_paths,
        rows_path,
        report_dir,
        names_path,
        thresholds=(0.3, 0.5, 0.7),
    )


def monthly_backtest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each month's purchases with a logistic regression trained on earlier months."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    return backtest.run(spark, *inputs, create_scratch_dir(spark, "backtest"))


def custom_encoding_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one-hot columns for country and source and return their row and chargeback counts."""
    warehouse = Warehouse(spark, sf_dir)
    output_dir = create_scratch_dir(spark, "indicators")
    settings = indicator_table.EncodingSettings("charged_back", ("country", "source"))
    updates_path = warehouse.location("shop_updates")
    return indicator_table.run(
        spark, *warehouse.shop_inputs(), output_dir, updates_path, settings
    )


def card_fraud_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both classifiers on card payments and score every payment with the better one."""
    payments_path = Warehouse(spark, sf_dir).location("card_transactions")
    return card_fraud.run(
        spark, payments_path, create_scratch_dir(spark, "card-models")
    )


def geo_table_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the table of cleaned, geolocated purchases."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    return geo_table.build(spark, *inputs, create_scratch_dir(spark, "geo-table")).rows


def geo_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all updates into the geolocated purchases table and return the result."""
    warehouse = Warehouse(spark, sf_dir)
    lookup = CountryLookup.build(warehouse.table("ip_ranges")).stored()
    purchases = CurrentPurchases(
        spark, create_scratch_dir(spark, "current-purchases"), lookup
    )
    purchases.start(warehouse.table("shop_transactions"))
    purchases.merge(warehouse.table("shop_updates"))
    output_cols = (
        "user_id",
        "purchase_time",
        "purchase_value",
        "ip_address",
        "class",
        "country",
    )
    return purchases.table.read().select("txn_id", *output_cols, "last_update_id")


def velocity_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply updates to the velocity table and return changed rows with their old and new counts."""
    warehouse = Warehouse(spark, sf_dir)
    velocities = CurrentVelocities(
        spark, create_scratch_dir(spark, "current-velocities")
    )
    velocities.start(warehouse.table("shop_transactions"))
    return velocities.refresh(warehouse.table("shop_updates"))
