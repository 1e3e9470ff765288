"""Simple risk rules that a fraud team can apply and backtest without a model.

All functions expect one row per purchase. A rule doesn't fire when a value it needs is null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    dense_rank,
    hour,
    lit,
    pmod,
    try_divide,
    when,
)

from tillwatch.functions.columns import explode_rows, ratio_or_zero, sum_columns
from tillwatch.functions.times import to_micros, micros_between
from tillwatch.operators.fraud_rates import MIN_TRANSACTIONS
from tillwatch.operators.geo import UNKNOWN
from tillwatch.operators.velocity import add_velocity
from tillwatch.runtime import broadcast_if_small


@dataclass(frozen=True)
class NewAccountRule:
    """Flags purchases made less than ``within`` after signup, or before signup."""

    within: timedelta = timedelta(minutes=30)

    def fires(self) -> Column:
        return micros_between(col("signup_time"), col("purchase_time")) < to_micros(
            self.within
        )


@dataclass(frozen=True)
class HighVelocityRule:
    """Flags a purchase if, including it, the account exceeds ``limit`` purchases in ``hours``."""

    hours: int = 1
    limit: int = 3

    @property
    def count(self) -> Column:
        return col(f"txn_count_{self.hours}h")

    def fires(self) -> Column:
        return self.count >= self.limit


@dataclass(frozen=True)
class NightPurchaseRule:
    """Flags purchases whose hour of day is in ``[start, end)``. The range may span midnight."""

    start: int = 0
    end: int = 5

    def fires(self) -> Column:
        hours_since_start = pmod(hour("purchase_time") - self.start, lit(24))
        return hours_since_start < (self.end - self.start) % 24


@dataclass(frozen=True)
class YoungBuyerRule:
    """Flags purchases by buyers younger than ``age``."""

    age: int = 25

    def fires(self) -> Column:
        return col("age") < self.age


Rule = NewAccountRule | HighVelocityRule | NightPurchaseRule | YoungBuyerRule

STANDARD_RULES: Mapping[str, Rule] = {
    "new_account": NewAccountRule(),
    "high_velocity": HighVelocityRule(),
    "night": NightPurchaseRule(),
    "young": YoungBuyerRule(),
}
RULE_VARIANTS: Mapping[str, Rule] = {
    "signup_30m": NewAccountRule(),
    "signup_1h": NewAccountRule(timedelta(hours=1)),
    "velocity_1h": HighVelocityRule(),
    "velocity_24h": HighVelocityRule(hours=24),
    "night_00_05": NightPurchaseRule(),
    "night_22_05": NightPurchaseRule(start=22),
    "age_under_25": YoungBuyerRule(),
}


def add_flags(
    purchases: DataFrame, rules: Mapping[str, Rule] = STANDARD_RULES
) -> DataFrame:
    """Add a boolean column per named rule, and ``flag_count``, the number of rules that fired."""
    windows = sorted(
        {rule.hours for rule in rules.values() if isinstance(rule, HighVelocityRule)}
    )
    with_velocity = add_velocity(purchases, *windows) if windows else purchases
    flags = [
        coalesce(rule.fires(), lit(False)).alias(name) for name, rule in rules.items()
    ]
    flag_count = sum_columns(col(name).cast("int") for name in rules)
    return with_velocity.select(*purchases.columns, *flags).withColumn(
        "flag_count", flag_count
    )


def backtest(
    purchases: DataFrame, rules: Mapping[str, Rule] = RULE_VARIANTS
) -> DataFrame:
    """Compute each rule's precision and recall. Unlabelled purchases only count toward velocity."""
    is_fraud = col("class") == 1
    labelled = add_flags(purchases, rules).filter(col("class").isin(0, 1))
    rule_counts = [
        array(count_if(name), count_if(col(name) & is_fraud)).alias(name)
        for name in rules
    ]
    rows = [
        {"rule": name, "flagged": col(name)[0], "frauds_caught": col(name)[1]}
        for name in rules
    ]
    true_positives = col("frauds_caught")
    return (
        labelled.agg(count_if(is_fraud).alias("_frauds"), *rule_counts)
        .select(explode_rows(*rows), "_frauds")
        .withColumn("precision", ratio_or_zero(true_positives, col("flagged")))
        .withColumn("recall", ratio_or_zero(true_positives, col("_frauds")))
        .drop("_frauds")
    )


def build_blocklist(
    purchases: DataFrame, rule: HighVelocityRule = HighVelocityRule()
) -> DataFrame:
    """Summarise velocity breaches per account: count, first and last time, and peak velocity."""
    with_velocity = add_velocity(
        purchases.dropna(subset=["user_id", "purchase_time"]), rule.hours
    )
    return (
        with_velocity.filter(rule.fires())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("breach_count"),
            F.min("purchase_time").alias("first_breach"),
            F.max("purchase_time").alias("last_breach"),
            F.max(rule.count).alias("peak_count"),
        )
    )


def country_tiers(
    countries: DataFrame, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Assign each country a risk tier by splitting the distinct fraud rates into tertiles.

    'Unknown', and countries with too few or no labelled purchases, are 'unrated'. If all rated
    countries have the same rate, they are all 'medium'.
    """
    rate = col("fraud_rate")
    is_rated = col("is_rated")
    rate_rank = col("_place")
    has_enough_data = (col("total_transactions") >= min_transactions) & rate.isNotNull()
    window = Window.partitionBy(is_rated)
    scaled_rank = try_divide(3 * rate_rank, F.max(rate_rank).over(window))
    tier = (
        when(~is_rated, "unrated")
        .when(scaled_rank < 1, "low")
        .when(scaled_rank > 2, "high")
    )
    return (
        countries.withColumn("is_rated", has_enough_data & (col("country") != UNKNOWN))
        .withColumn("_place", dense_rank().over(window.orderBy(rate)) - 1)
        .withColumn("risk_tier", tier.otherwise("medium"))
        .drop("_place")
    )


def add_country_tier(purchases: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join geolocated purchases to a stored tier table to add country fraud rate and risk tier."""
    tier_lookup = tiers.select(
        "country",
        col("fraud_rate").alias("country_fraud_rate"),
        "is_rated",
        "risk_tier",
    )
    enriched = purchases.join(broadcast_if_small(tier_lookup), "country", "left")
    enriched = enriched.fillna({"is_rated": False, "risk_tier": "unrated"})
    return enriched.select(*purchases.columns, *tier_lookup.columns[1:])
