"""IP-to-country geolocation.

An address is matched to the range with the greatest lower bound at or below it. Ties are broken by
the greatest upper bound, then the greatest country. No other range is considered.

Truncating each range where the next one starts makes the ranges disjoint without changing any
result. They are then indexed by the 4096-address buckets they overlap, which turns the range join
into an equi-join that avoids shuffling the purchases.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from tillwatch.errors import InputError
from tillwatch.frames import create_small_df
from tillwatch.functions.addresses import address_column
from tillwatch.runtime import MAX_BROADCAST_ROWS, materialize

UNKNOWN = "Unknown"
LOWER_BOUND_COLUMN = "lower_bound_ip_address"
UPPER_BOUND_COLUMN = "upper_bound_ip_address"

_BUCKET_BITS = 12
_BLOCK_BITS = 20


@dataclass(frozen=True)
class CountryLookup:
    """Bucketed index of IP ranges for country lookup joins.

    The index has at most one row per range plus one per bucket of the IPv4 space (2^20).
    """

    index: DataFrame
    is_small: bool

    @classmethod
    def build(
        cls, ranges_df: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
    ) -> CountryLookup:
        """Build the index. Lookups use a shuffle join above ``max_broadcast`` ranges."""
        resolved_df, range_count = _resolve_overlaps(
            ranges_df.select(LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN, "country")
        )
        lower = col(LOWER_BOUND_COLUMN)
        upper = col("effective_upper")
        buckets = sequence(
            _ip_prefix(lower, _BUCKET_BITS), _ip_prefix(upper, _BUCKET_BITS)
        )
        index_df = resolved_df.filter(
            upper.isNotNull() & col("country").isNotNull()
        ).select(
            explode(buckets).alias("_bucket"),
            lower.alias("_first"),
            upper.alias("_last"),
            col("country").alias("_country"),
        )
        return cls(index_df, range_count <= max_broadcast)

    def stored(self) -> CountryLookup:
        """Return a copy with the index materialised, for reuse across streaming micro-batches."""
        return replace(self, index=materialize(self.index))

    def locate(
        self,
        df: DataFrame,
        ip_column: str = "ip_address",
        output_column: str = "country",
    ) -> DataFrame:
        """Add each row's country, or 'Unknown' if unmatched. No rows are added or dropped."""
        if output_column.lower() in {name.lower() for name in df.columns}:
            raise InputError(f"the input already has a {output_column} column")
        address = col("_address")
        in_range = (
            _ip_prefix(address, _BUCKET_BITS) == col("_bucket")
        ) & address.between(col("_first"), col("_last"))
        return (
            df.withColumn("_address", address_column(df, ip_column))
            .join(
                broadcast(self.index) if self.is_small else self.index, in_range, "left"
            )
            .withColumn(output_column, coalesce("_country", lit(UNKNOWN)))
            .drop("_address", *self.index.columns)
        )


def geolocate(
    df: DataFrame, ranges_df: DataFrame, ip_column: str = "ip_address"
) -> DataFrame:
    """Add the ``country`` for each row's IP address."""
    return CountryLookup.build(ranges_df).locate(df, ip_column)


def audit_ranges(ranges_df: DataFrame) -> DataFrame:
    """Return each distinct range with its ``copies`` count, ``status`` and effective upper bound.

    The status is 'shadowed' if another range with the same lower bound takes precedence, 'inverted'
    if it ends before it starts, 'cut' if the next range starts inside it, and 'ok' otherwise.
    """
    distinct_df = ranges_df.groupBy(
        LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN, "country"
    ).agg(count("*").alias("copies"))
    return _resolve_overlaps(distinct_df)[0]


def _ip_prefix(address: Column, host_bits: int) -> Column:
    """Drop an address's host bits. Values below or above the IPv4 range get one prefix per side."""
    return shiftright(least(greatest(address, lit(-1)), lit(2**32)), host_bits)


def _resolve_overlaps(ranges_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ranges with ``status`` and ``effective_upper`` added, and the range count.

    Ranges are partitioned into at most 4098 address blocks to avoid sorting in a single task. Each
    block gets a sentinel row holding the first lower bound of the next block.
    """
    lower = col(LOWER_BOUND_COLUMN)
    upper = col(UPPER_BOUND_COLUMN)
    with_block_df = ranges_df.dropna(
        subset=[LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN]
    ).withColumn("_block", _ip_prefix(lower, _BLOCK_BITS))
    block_stats_df = with_block_df.groupBy("_block").agg(
        F.min(lower).alias("start"), count("*").alias("size")
    )
    blocks = sorted(block_stats_df.collect())
    sentinels_df = create_small_df(
        ranges_df.sparkSession,
        [
            (block["_block"], next_block["start"])
            for block, next_block in pairwise(blocks)
        ],
        f"_block bigint, {LOWER_BOUND_COLUMN} bigint",
    )
    block_window = Window.partitionBy("_block").orderBy(
        LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN, "country"
    )
    next_lower = col("_next_lower")
    status = col("status")
    resolved_df = (
        with_block_df.unionByName(sentinels_df.coalesce(1), allowMissingColumns=True)
        .withColumn("_next_lower", lead(lower).over(block_window))
        .filter(upper.isNotNull())
        .withColumn(
            "status",
            when(next_lower == lower, "shadowed")
            .when(upper < lower, "inverted")
            .when(next_lower <= upper, "cut")
            .otherwise("ok"),
        )
        .withColumn(
            "effective_upper",
            when(status == "cut", next_lower - 1).when(status == "ok", upper),
        )
        .drop("_block", "_next_lower")
    )
    return resolved_df, sum(block["size"] for block in blocks)
