"""Velocity features: trailing-window purchase counts per account, device or IP address."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.addresses import address_column
from tillwatch.functions.text import strip
from tillwatch.functions.times import epoch_micros, to_micros, time_column
from tillwatch.operators.windows import trailing_counts
from tillwatch.runtime import materialize

HOUR = timedelta(hours=1)
DAY = timedelta(hours=24)


def add_recent_counts(
    purchases: DataFrame,
    key: Column,
    windows: Mapping[str, timedelta],
    time_col: str = "purchase_time",
    id_col: str = "txn_id",
) -> DataFrame:
    """Add, per named window, the number of purchases with the same key in ``[t - window, t)``.

    The purchase itself and others with the same timestamp are excluded. The count is 0 if the key
    or timestamp is null. The input must already be deduplicated.
    """
    spans = {name: to_micros(window) for name, window in windows.items()}
    event_time = epoch_micros(time_column(purchases, time_col))
    return trailing_counts(purchases, key, event_time, spans, id_col)


def add_velocity(purchases: DataFrame, *hours: int) -> DataFrame:
    """Add each account's ``txn_count_<hours>h`` for the given windows, by default 24 hours."""
    windows = {f"txn_count_{length}h": length * HOUR for length in hours or (24,)}
    return add_recent_counts(purchases, col("user_id"), windows)


def device_and_ip_velocity(purchases: DataFrame) -> DataFrame:
    """Count recent purchases per device and per IP address to detect multi-accounting."""
    keys_df = purchases.select(
        "txn_id",
        "purchase_time",
        strip(col("device_id")).alias("device"),
        address_column(purchases).alias("address"),
    )

    def add_counts(df: DataFrame, key_col: str) -> DataFrame:
        windows = {f"{key_col}_count_1h": HOUR, f"{key_col}_count_24h": DAY}
        return add_recent_counts(df, col(key_col), windows).drop(key_col)

    return add_counts(materialize(add_counts(keys_df, "device")), "address").drop(
        "purchase_time"
    )
