"""Incremental changes to stored tables from late-arriving and updated purchases.

A version is identified by ``received_at`` and ``last_update_id``; both are null on a purchase
that was never updated. Versions are ordered by ``received_at``, then by update id. The stored side
of every join is first filtered to the changed keys, so it is scanned but not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from tillwatch.frames import union_all
from tillwatch.operators.cleaning import replace_nans_with_nulls
from tillwatch.operators.velocity import add_velocity
from tillwatch.runtime import broadcast_if_small, materialize

VERSION_COLUMNS = ("received_at", "last_update_id")
# The only columns needed to compute velocity.
TIMELINE_COLUMNS = ("txn_id", "user_id", "purchase_time")
PURCHASE_DAY = "unix_date(cast(purchase_time as date))"


def build_initial_versions(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases for the initial load and add null version columns."""
    return (
        replace_nans_with_nulls(purchases)
        .distinct()
        .withColumn("received_at", lit(None).cast("timestamp_ntz"))
        .withColumn("last_update_id", lit(None).cast("bigint"))
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update per purchase. Spark drops most older ones before the shuffle."""
    versions = replace_nans_with_nulls(updates).withColumnRenamed(
        "update_id", "last_update_id"
    )
    newest_first = Window.partitionBy("txn_id").orderBy(*map(desc, VERSION_COLUMNS))
    ranked = versions.withColumn("_place", row_number().over(newest_first))
    return ranked.filter(col("_place") == 1).drop("_place")


def get_stored_versions(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Return stored rows whose ``txn_id`` is in ``versions``, which should be cached or stored."""
    ids = versions.select("txn_id")
    min_id, max_id, count = ids.agg(
        F.min("txn_id"), F.max("txn_id"), F.count("*")
    ).first()
    in_range = stored.filter(col("txn_id").between(lit(min_id), lit(max_id)))
    return in_range.join(broadcast_if_small(ids, rows=count), "txn_id", "left_semi")


def filter_newer_versions(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``latest`` versions that have no match in ``existing`` or are newer than it."""
    stored_versions = existing.select("txn_id", struct(*VERSION_COLUMNS).alias("_held"))
    is_newer = col("_held.received_at").isNull() | (
        struct(*VERSION_COLUMNS) > col("_held")
    )
    return latest.join(stored_versions, "txn_id", "left").filter(is_newer).drop("_held")


def find_new_purchases(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return deduplicated purchases not yet stored. For updates, keep only the latest version."""
    if {"received_at", "update_id"} <= set(incoming.columns):
        incoming = get_latest_versions(incoming).drop(*VERSION_COLUMNS)
    latest = materialize(incoming.distinct())
    return latest.join(
        get_stored_versions(stored.select("txn_id"), latest), "txn_id", "left_anti"
    )


def add_chargebacks(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the label ``charged_back``: 1 if any update ever marked the purchase as fraud, else 0."""
    frauds = updates.filter(col("class") == 1).select(
        "txn_id", lit(1).alias("charged_back")
    )
    return purchases.join(frauds.distinct(), "txn_id", "left").fillna(
        0, ["charged_back"]
    )


def get_recompute_scope(
    stored: DataFrame, incoming: DataFrame, replaced: DataFrame | None = None
) -> DataFrame:
    """Return the rows needed to recompute ``txn_count_24h``, with ``incoming`` merged in.

    ``incoming`` has the stored table's columns except the count. If it includes updates that may
    change a purchase's account or time, ``replaced`` holds the stored rows they supersede.

    A purchase affects its account's counts on the same day and the next, and recomputing those
    also needs the previous day. Only these days of these accounts are in scope.
    """
    changes = [incoming] if replaced is None else [incoming, replaced]
    changed_keys = [df.select("user_id", "purchase_time") for df in changes]
    existing = find_rows_near_changes(stored, union_all(changed_keys).dropna())
    if replaced is not None:
        existing = existing.unionByName(replaced.withColumn("_affected", lit(False)))
    candidates = existing.withColumnRenamed("txn_count_24h", "old_count").unionByName(
        incoming.withColumn("_arrived", lit(True)), allowMissingColumns=True
    )
    txn_window = Window.partitionBy("txn_id").orderBy(
        desc("_arrived"), desc("_affected")
    )
    old_count = coalesce("old_count", lead("old_count").over(txn_window))
    ranked = candidates.withColumns(
        {"old_count": old_count, "_place": row_number().over(txn_window)}
    )
    return ranked.filter(col("_place") == 1).drop("_place")


def compute_velocity_upserts(scope: DataFrame) -> DataFrame:
    """Return the rows to upsert so that the table matches a full recompute.

    These are the incoming rows and all other rows whose count changes, with ``old_count`` where
    there is one. ``scope`` should be cached or stored.
    """
    is_changed = col("_affected") & (col("old_count") != col("txn_count_24h"))
    return (
        add_velocity(scope)
        .filter(col("_arrived") | is_changed)
        .drop("_arrived", "_affected")
    )


def find_rows_near_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return stored rows within one calendar day of a change to the same account.

    Rows included only as the previous day's lookback have ``_affected`` set to false.
    """
    time = col("purchase_time")
    day = expr(PURCHASE_DAY)
    start_day, stop_day, count = changes.agg(
        F.min(day) - 1, F.max(day) + 2, F.count("*")
    ).first()
    start, stop = (
        date_from_unix_date(lit(n)).cast("timestamp_ntz") for n in (start_day, stop_day)
    )
    user_days = (
        changes.select("user_id", time, explode(lit([-1, 0, 1])).alias("shift"))
        .groupBy("user_id", (day + col("shift")).alias("_day"))
        .agg((F.max("shift") >= 0).alias("_affected"))
    )
    user_days = broadcast_if_small(user_days, rows=3 * count)

    # A simple time range predicate enables data skipping; the join then filters by account.
    in_range = stored.filter((time >= start) & (time < stop))
    return (
        in_range.withColumn("_day", day)
        .join(user_days, ["user_id", "_day"])
        .drop("_day")
    )
