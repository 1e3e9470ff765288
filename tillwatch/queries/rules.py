"""Queries that apply and backtest risk rules on purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import rules
from tillwatch.plans import scoring
from tillwatch.queries.warehouse import Warehouse
from tillwatch.runtime import create_scratch_dir

_RULE_INPUTS = ("user_id", "signup_time", "purchase_time", "age")


def risk_rule_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add new-account, high-velocity, night-time and young-buyer flags to each purchase."""
    return rules.add_flags(Warehouse(spark, sf_dir).purchases(*_RULE_INPUTS)).drop(
        *_RULE_INPUTS
    )


def risk_rule_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall for the recommended rules and their variants."""
    return rules.backtest(Warehouse(spark, sf_dir).purchases(*_RULE_INPUTS, "class"))


def country_risk_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each purchase with its country's fraud rate and risk tier."""
    inputs = Warehouse(spark, sf_dir).shop_inputs()
    return scoring.assign_country_tiers(
        spark, *inputs, create_scratch_dir(spark, "tiers")
    )


def velocity_block_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accounts that exceeded three purchases in an hour."""
    return rules.build_blocklist(
        Warehouse(spark, sf_dir).purchases("user_id", "purchase_time")
    )
