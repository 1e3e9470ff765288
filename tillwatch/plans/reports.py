"""Build the tables behind the charts in the exploratory and feature reports.

Each job returns its ``overview`` table: purchase count, fraud count and fraud rate per ``section``
and ``item``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillwatch.frames import union_all
from tillwatch.operators import fraud_rates, histograms
from tillwatch.operators.features import hours_since_signup
from tillwatch.operators.profiling import preview, profile_tables
from tillwatch.operators.scaling import pooled_feature_moments
from tillwatch.plans import geo_table
from tillwatch.plans.preprocess import PreprocessSettings, split_with_features
from tillwatch.runtime import run_concurrently
from tillwatch.sources.tables import build_feature_names_table, log_table, write_tables

# A country needs this many purchases before its fraud rate is ranked in the report.
MIN_RANKED_TRANSACTIONS = 500


def write_exploratory_report(
    spark: SparkSession, purchases: str, ip_ranges: str, report: str
) -> DataFrame:
    """Write data quality, class balance, distributions, and fraud by category and country."""
    geo_data = geo_table.build(spark, purchases, ip_ranges, report)
    geolocated = geo_data.rows
    base_tables = {
        "columns": profile_tables(
            {"purchases": geo_data.raw, "ip_ranges": geo_data.ranges}
        ),
        "purchases_preview": preview(geo_data.raw),
        "ip_ranges_preview": preview(geo_data.ranges),
        "class_distribution": fraud_rates.class_distribution(geolocated),
        "histograms": histograms.class_histograms(
            geolocated, ["purchase_value", "age"], histograms.VALUE_BINS
        ),
        "categories": fraud_rates.by_category(geolocated),
        "countries": fraud_rates.by_country(geolocated),
    }
    stored = write_tables(base_tables, report)

    categories = stored["categories"]
    countries = stored["countries"]
    overall_rates = fraud_rates.fraud_rates(geolocated, lit("all").alias("all"))
    top_rate_countries = fraud_rates.top_by_rate(countries, MIN_RANKED_TRANSACTIONS)
    sections = [
        _format_section(overall_rates, col("all"), "all"),
        _format_section(categories, col("column_name"), "category"),
        _format_section(
            fraud_rates.top_by_count(countries), lit("top_count"), "country"
        ),
        _format_section(top_rate_countries, lit("top_rate"), "country"),
    ]
    shape_aggs = F.max("row_count").alias("row_count"), count("*").alias("column_count")
    derived_tables = {
        "shapes": stored["columns"].groupBy("table_name").agg(*shape_aggs),
        "commonest_categories": fraud_rates.commonest_categories(categories),
        "overview": union_all(sections),
    }
    return write_tables(derived_tables, report)["overview"]


def write_feature_report(
    spark: SparkSession,
    purchases: str,
    ip_ranges: str,
    report: str,
    settings: PreprocessSettings = PreprocessSettings(),
) -> DataFrame:
    """Write fraud rates by hour, weekday and velocity, and class balance per preprocessing step."""
    geolocated = geo_table.build(
        spark, purchases, ip_ranges, report, settings.label
    ).rows
    features_df, layout = split_with_features(geolocated, settings)
    train_df = features_df.filter(col("split") == "train")
    delays = features_df.withColumn("hours_since_signup", hours_since_signup())

    def summarize_feature_matrix() -> DataFrame:
        row_count, country_count = features_df.agg(
            count("*"), count_distinct("country")
        ).first()
        counts = {
            "row_count": row_count,
            "feature_count": len(layout.names),
            "countries": country_count,
        }
        expand = layout.expansion(layout.fit_scaler(train_df))
        moments = pooled_feature_moments(
            train_df.select(expand(col("features")).alias("features"))
        )
        return moments.withColumns(
            {name: lit(n).cast("bigint") for name, n in counts.items()}
        )

    summary, delay_density, velocity_histogram = run_concurrently(
        spark,
        summarize_feature_matrix,
        lambda: histograms.class_histograms(
            delays, ["hours_since_signup"], histograms.SIGNUP_DELAY_BINS
        ),
        lambda: histograms.velocity_histogram(features_df),
    )
    sections = [
        _format_section(
            fraud_rates.fraud_rates(features_df, "hour_of_day"),
            lit("hour"),
            "hour_of_day",
        ),
        _format_section(
            fraud_rates.fraud_rates(features_df, "day_of_week"),
            lit("weekday"),
            "day_of_week",
        ),
        _format_section(
            fraud_rates.by_velocity(features_df), lit("velocity"), "txn_count_24h"
        ),
        _format_section(
            fraud_rates.fraud_rates(features_df, "split"), lit("split"), "split"
        ),
        _format_section(
            _project_oversampled_distribution(train_df), lit("split"), "split"
        ),
    ]
    tables = {
        "matrix_summary": summary,
        "feature_names": build_feature_names_table(spark, layout.names),
        "signup_delay_density": delay_density,
        "velocity_histogram": velocity_histogram,
        "overview": union_all(sections),
    }
    stored = write_tables(tables, report)
    log_table("feature matrix", stored["matrix_summary"])
    return stored["overview"]


def _format_section(rates: DataFrame, section: Column, item_col: str) -> DataFrame:
    return rates.select(
        section.alias("section"),
        col(item_col).cast("string").alias("item"),
        *fraud_rates.MEASURES,
    )


def _project_oversampled_distribution(train_df: DataFrame) -> DataFrame:
    """Compute the training set's class balance after oversampling, using only its class counts."""
    majority_count = F.max("count")
    num_classes = count("*")
    num_fraud_classes = count_if(col("class") == 1)
    class_counts = train_df.groupBy("class").count()
    return class_counts.groupBy(lit("oversampled").alias("split")).agg(
        (majority_count * num_classes).alias("total_transactions"),
        (majority_count * num_fraud_classes).alias("fraud_count"),
        (num_fraud_classes / num_classes).alias("fraud_rate"),
    )
