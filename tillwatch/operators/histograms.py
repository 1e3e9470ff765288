"""Equal-width histograms that compare fraud with legitimate purchases."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
)

from tillwatch.frames import create_small_df
from tillwatch.runtime import materialize

VALUE_BINS = 40
SIGNUP_DELAY_BINS = 50
VELOCITY_BINS = 20

_GROUP_KEYS = ["column_name", "class"]


@dataclass(frozen=True)
class ClassBins:
    """Equal-width bins over the min-max range of each column and class.

    Duplicates don't affect the range, so bins can be fitted before an expensive ``distinct``.
    """

    names: Sequence[str]
    bins: int
    ranges: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], bins: int) -> ClassBins:
        """Compute the range of the finite values, padding zero-width ranges by 0.5 on each side."""
        bounds_df = (
            _unpivot_finite_values(df, columns)
            .groupBy(*_GROUP_KEYS)
            .agg(F.min("value"), F.max("value"))
        )
        ranges = [
            (
                (name, label, low, high)
                if low < high
                else (name, label, low - 0.5, high + 0.5)
            )
            for name, label, low, high in bounds_df.collect()
        ]
        schema = "column_name string, class int, low double, high double"
        return cls(columns, bins, create_small_df(df.sparkSession, ranges, schema))

    def count(self, df: DataFrame, weight: Column | int = 1) -> DataFrame:
        """Return the edges, ``row_count`` and ``density`` of every bin, including empty bins.

        The last bin includes its upper edge. The density integrates to 1 per column and class.
        """
        low = col("low")
        span = col("high") - col("low")
        bin_index = col("bin")
        raw_bin = floor(try_divide((col("value") - low) * self.bins, span))
        binned_df = (
            _unpivot_finite_values(df, self.names, weight)
            .join(broadcast(self.ranges), _GROUP_KEYS)
            .withColumn("bin", least(raw_bin, lit(self.bins - 1)).cast("int"))
        )
        all_bins_df = self.ranges.select(
            "*", explode(sequence(lit(0), lit(self.bins - 1))).alias("bin")
        )
        counts_df = (
            binned_df.unionByName(all_bins_df, allowMissingColumns=True)
            .groupBy(*self.ranges.columns, "bin")
            .agg(coalesce(F.sum("weight"), lit(0)).alias("row_count"))
        )
        group_total = F.sum("row_count").over(Window.partitionBy(*_GROUP_KEYS))
        return counts_df.select(
            *_GROUP_KEYS,
            "bin",
            (low + bin_index * span / self.bins).alias("bin_lower"),
            (low + (bin_index + 1) * span / self.bins).alias("bin_upper"),
            "row_count",
            try_divide("row_count", group_total * (span / self.bins)).alias("density"),
        )


def class_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute per-class histograms of the given columns in two scans."""
    return ClassBins.fit(df, columns, bins).count(df)


def velocity_histogram(velocity_df: DataFrame, bins: int = VELOCITY_BINS) -> DataFrame:
    """Compute the per-class ``txn_count_24h`` histogram, evaluating the expensive input once."""
    counts_df = materialize(velocity_df.groupBy("class", "txn_count_24h").count())
    return ClassBins.fit(counts_df, ["txn_count_24h"], bins).count(
        counts_df, col("count")
    )


def _unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    wide_df = df.filter(col("class").isin(0, 1)).select(
        "class",
        lit(weight).alias("weight"),
        *[col(name).cast("double") for name in columns],
    )
    long_df = wide_df.unpivot(
        ["class", "weight"], list(columns), "column_name", "value"
    )
    return long_df.filter(F.abs("value") < math.inf)
