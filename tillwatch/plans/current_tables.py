"""Tables updated incrementally with chargebacks, corrections and late-arriving purchases.

Merges are idempotent and independent of update order and batching. They are also atomic: an
interrupted merge leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from tillwatch.operators import updates as versions
from tillwatch.operators.geo import CountryLookup
from tillwatch.operators.velocity import add_velocity
from tillwatch.runtime import cached, materialize
from tillwatch.sources.keyed_table import KeyedTable

ROWS_PER_PART = 2**24


class CurrentPurchases:
    """The latest version of every purchase, uncleaned and geolocated, partitioned by id range."""

    def __init__(self, spark: SparkSession, folder: str, lookup: CountryLookup) -> None:
        self.table = KeyedTable(spark, folder, ["txn_id"], split_by="txn_id")
        self.lookup = lookup

    def start(self, purchases: DataFrame, rows_per_part: int = ROWS_PER_PART) -> None:
        """Write the initial load of purchases, unless the table already exists."""
        if self.table.last_commit() < 0:
            geolocated = self.lookup.locate(versions.build_initial_versions(purchases))
            self.table.replace(
                geolocated,
                part_width=min(rows_per_part * _estimate_id_gap(purchases), 2**62),
            )

    def merge(self, updates: DataFrame, commit: int | None = None) -> None:
        """Upsert the updates that are new or newer than the stored version."""
        with cached(versions.get_latest_versions(updates)) as latest:
            existing = versions.get_stored_versions(
                self.table.read(self.table.parts_of(latest)), latest
            )
            self.table.upsert(
                self.lookup.locate(versions.filter_newer_versions(latest, existing)),
                commit,
            )


class CurrentVelocities:
    """Every purchase's ``txn_count_24h``, computed from the latest versions, partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, folder, ["txn_id"], split_by=versions.PURCHASE_DAY
        )

    def start(self, purchases: DataFrame) -> None:
        """Write the counts for the initial load of purchases, unless the table already exists."""
        if self.table.last_commit() < 0:
            initial = versions.build_initial_versions(
                purchases.select(*versions.TIMELINE_COLUMNS)
            )
            self.table.replace(add_velocity(initial))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply the updates, and return ``old_count`` and ``new_count`` wherever they differ.

        An update doesn't include its purchase's previous date, so ids are looked up in all
        partitions, whose files are sorted by id. Only the days around the changes are recomputed
        and written.
        """
        projected = updates.select(
            *versions.TIMELINE_COLUMNS, "received_at", "update_id"
        )
        latest = materialize(versions.get_latest_versions(projected))
        existing = materialize(versions.get_stored_versions(self.table.read(), latest))
        incoming = materialize(versions.filter_newer_versions(latest, existing))
        replaced = materialize(existing.join(incoming, "txn_id", "left_semi"))
        days = self.table.parts_of(incoming.unionByName(replaced, True), margin=1)
        scope = materialize(
            versions.get_recompute_scope(self.table.read(days), incoming, replaced)
        )
        upserts = materialize(versions.compute_velocity_upserts(scope))
        if not upserts.isEmpty():
            self.table.upsert(upserts.drop("old_count"), moved=replaced)
        counts = upserts.select(
            "txn_id", "old_count", col("txn_count_24h").alias("new_count")
        )
        return counts.filter(~col("old_count").eqNullSafe(col("new_count")))


def _estimate_id_gap(purchases: DataFrame) -> int:
    """Estimate the typical gap between consecutive ids from their interquartile range."""
    quartiles_expr = percentile_approx("txn_id", [0.25, 0.75])
    quartiles, row_count = purchases.agg(quartiles_expr, count("*")).first()
    return max(1, 2 * (quartiles[1] - quartiles[0]) // row_count) if quartiles else 1
