"""Feature attribution and feature importance queries for the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models import explanations
from tillwatch.models.fraud_model import FraudModel
from tillwatch.queries.warehouse import Warehouse
from tillwatch.runtime import materialize, create_scratch_dir
from tillwatch.sources.tables import write_table


def tree_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the tree model's exact Shapley values per test row and feature."""
    attributions = _compute_attributions(*_load_model_and_test_set(spark, sf_dir))
    return write_table(
        attributions, create_scratch_dir(spark, "attributions"), "tree_attributions"
    )


def linear_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logistic model's contributions per test row and feature."""
    return _compute_attributions(
        *_load_model_and_test_set(spark, sf_dir, "linear_terms")
    )


def top_fraud_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tree model's top 15 features by mean absolute contribution on the test set."""
    model, test_df = _load_model_and_test_set(spark, sf_dir)
    return explanations.top_features(model.explain(test_df), model.feature_names, 15)


def attribution_summary_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values and contributions of the top 20 features for every test row."""
    model, test_df = _load_model_and_test_set(spark, sf_dir)
    explained = materialize(model.explain(test_df.select("row_id", "features")))
    top_features = explanations.top_features(explained, model.feature_names, 20)
    return explanations.summary_points(explained, model.feature_names, top_features)


def case_breakdowns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain a true positive, false positive and false negative, from base value to prediction."""
    model, test_df = _load_model_and_test_set(spark, sf_dir)
    cases = explanations.case_rows(
        test_df, explanations.pick_cases(model.score(test_df))
    )
    return explanations.breakdowns(model.explain(cases), model.feature_names)


def attribution_waterfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 14 largest contributions for one true positive, plus the sum of the rest."""
    model, test_df = _load_model_and_test_set(spark, sf_dir)
    true_positive = explanations.pick_cases(model.score(test_df)).filter(
        col("case_name") == "true_positive"
    )
    explained = model.explain(explanations.case_rows(test_df, true_positive))
    return explanations.waterfall(explained, model.feature_names)


def gain_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved tree model's top 20 features by total split gain."""
    warehouse = Warehouse(spark, sf_dir)
    return explanations.gain_importance(
        warehouse.table("tree_nodes"), warehouse.table("model_features"), 20
    )


def alert_reason_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three reason codes for every row that the tree model flags."""
    warehouse = Warehouse(spark, sf_dir)
    return explanations.reason_codes(warehouse.saved_model(), warehouse.examples())


def country_attribution_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country indicator's mean contribution to the tree model's test predictions."""
    model, test_df = _load_model_and_test_set(spark, sf_dir)
    return explanations.category_effects(
        model.explain(test_df), model.feature_names, "country"
    )


def attribution_by_time_and_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tree model's mean contributions by hour, weekday and five-year age bin."""
    model, test_df = _load_model_and_test_set(spark, sf_dir)
    bin_widths = {"hour_of_day": 1, "day_of_week": 1, "age": 5}
    return explanations.banded_effects(
        model.explain(test_df), model.feature_names, bin_widths
    )


def _load_model_and_test_set(
    spark: SparkSession, sf_dir: str, model_table: str = "tree_nodes"
) -> tuple[FraudModel, DataFrame]:
    warehouse = Warehouse(spark, sf_dir)
    return warehouse.saved_model(model_table), warehouse.examples("test")


def _compute_attributions(model: FraudModel, df: DataFrame) -> DataFrame:
    attributions = explanations.by_feature(model.explain(df), model.feature_names)
    return attributions.select(
        "row_id", "feature", "feature_value", "contribution", "base_value"
    )
