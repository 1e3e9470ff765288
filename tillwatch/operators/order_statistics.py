"""Exact medians and other order statistics, without sorting or collecting the values.

Spark's built-in exact ``median`` holds every distinct value in one task. Here, each pass counts
values per bucket using map-side aggregation, and the next pass refines only the bucket that
contains the target rank. This usually takes two or three passes, and never more than six.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnan,
    lit,
    log,
    posexplode,
    rint,
    signum,
)
from pyspark.sql.types import IntegralType

from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.functions.columns import column
from tillwatch.runtime import run_concurrently

# The value range is unknown on the first pass, so it uses log-scale buckets.
_BUCKETS_PER_LOG_UNIT = 64
_MIN_LOG = -746
_FINE_BUCKETS = 4096
_MAX_HISTOGRAM_ROWS = 5_000_000


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


class _RankSearch(NamedTuple):
    """Search state: the target is the group's ``rank``-th smallest value within ``bucket``."""

    bucket: _Bucket
    rank: int

    @property
    def value(self) -> float | None:
        if self.rank == 1 or self.bucket.low == self.bucket.high:
            return self.bucket.low
        return self.bucket.high if self.rank == self.bucket.size else None


def order_statistics(
    df: DataFrame,
    choose_ranks: Callable[[dict[Hashable, int]], Mapping[Hashable, Sequence[int]]],
) -> dict[Hashable, list]:
    """Return the values at the requested ranks for each of a small number of groups.

    ``df`` has the columns ``group`` and ``value`` (BIGINT or DOUBLE); nulls and NaNs are
    ignored. ``choose_ranks`` takes the group sizes and returns the target ranks for each group.
    Rank 1 is the smallest value; rank 0 yields None.
    """
    value = col("value")
    df = df.filter(col("group").isNotNull() & value.isNotNull() & ~isnan(value))
    log_bucket = rint((log(F.abs(value * 1.0)) - _MIN_LOG) * _BUCKETS_PER_LOG_UNIT)
    histograms = _histograms(
        df, "group", coalesce(signum(value) * log_bucket, lit(0.0))
    )

    ranks = choose_ranks(
        {group: sum(b.size for b in buckets) for group, buckets in histograms.items()}
    )
    searches = {
        (group, rank): _locate_rank(histograms[group], rank)
        for group in ranks
        for rank in ranks[group]
        if rank > 0
    }
    while unresolved := {
        key: search for key, search in searches.items() if search.value is None
    }:
        searches.update(_refine_searches(df, unresolved))
    return {
        group: [
            searches[group, rank].value if rank > 0 else None for rank in ranks[group]
        ]
        for group in ranks
    }


def exact_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float | Fraction]:
    """Return the interpolated median of each numeric column, omitting columns with no values.

    Medians of integer columns are exact fractions, since a double can't represent every BIGINT.
    """
    int_cols = [
        name for name in names if isinstance(df.schema[name].dataType, IntegralType)
    ]
    float_cols = [name for name in names if name not in int_cols]
    int_bounds, float_bounds = run_concurrently(
        df.sparkSession,
        partial(_middle_values, df, int_cols, "bigint"),
        partial(_middle_values, df, float_cols, "double"),
    )
    return {
        **{name: Fraction(low + high, 2) for name, (low, high) in int_bounds.items()},
        **{
            name: low if low == high else low / 2 + high / 2
            for name, (low, high) in float_bounds.items()
        },
    }


def _middle_values(
    df: DataFrame, names: Sequence[str], data_type: str
) -> dict[str, list]:
    if not names:
        return {}
    exploded = posexplode(array(*[column(name).cast(data_type) for name in names]))
    median_bounds = order_statistics(
        df.select(exploded.alias("group", "value")),
        lambda sizes: {group: [(n + 1) // 2, n // 2 + 1] for group, n in sizes.items()},
    )
    return {names[position]: pair for position, pair in median_bounds.items()}


def _histograms(
    df: DataFrame, key: str, bucket: Column
) -> dict[Hashable, list[_Bucket]]:
    """Return each key's non-empty buckets in ascending order.

    ``bucket`` must be monotonically non-decreasing in ``value``.
    """
    counts_df = df.groupBy(key, bucket.alias("bucket")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    buckets_by_key = defaultdict(list)
    for row in collect_at_most(
        counts_df, _MAX_HISTOGRAM_ROWS, "buckets; there are too many groups"
    ):
        buckets_by_key[row[key]].append(_Bucket(row["low"], row["high"], row["size"]))
    return {name: sorted(buckets) for name, buckets in buckets_by_key.items()}


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> _RankSearch:
    cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
    index = bisect_left(cumulative_counts, rank)
    return _RankSearch(
        buckets[index], rank - (cumulative_counts[index] - buckets[index].size)
    )


def _refine_searches(
    df: DataFrame, searches: Mapping[tuple, _RankSearch]
) -> dict[tuple, _RankSearch]:
    """Narrow every unresolved search to a finer bucket in a single pass."""
    spans = list({(group, search.bucket) for (group, _), search in searches.items()})
    dtypes = dict(df.dtypes)
    spans_df = create_small_df(
        df.sparkSession,
        [
            (span, group, bucket.low, bucket.high)
            for span, (group, bucket) in enumerate(spans)
        ],
        f"span int, `group` {dtypes['group']}, start {dtypes['value']}, stop {dtypes['value']}",
    )
    value = col("value")
    start = col("start")
    stop = col("stop")
    in_range_df = df.join(broadcast(spans_df), "group").filter(
        value.between(start, stop)
    )
    histograms = _histograms(
        in_range_df, "span", floor((value - start) / (stop - start) * _FINE_BUCKETS)
    )
    return {
        (group, rank): _locate_rank(
            histograms[spans.index((group, search.bucket))], search.rank
        )
        for (group, rank), search in searches.items()
    }
