"""Feature vector standardisation.

Spark ML's StandardScaler divides by the sample standard deviation and zeroes features that were
constant during fitting. This scaler uses the population standard deviation and only centres them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, size, stddev_pop

from tillwatch.errors import InputError
from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.functions.columns import array_literal
from tillwatch.sources import files
from tillwatch.sources.tables import MAX_FEATURES, read_table, write_table

_SCALER_TABLE = "scaler"


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature as ``(value - center) / spread``."""

    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scaler:
        """Compute the mean and population standard deviation of every feature in a single scan."""
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary = metrics.summary(array_to_vector(col("features"))).alias("summary")
        stats_by_size = train_df.groupBy(size("features")).agg(summary).take(2)
        if not stats_by_size:
            raise InputError("there are no training rows to fit a scaler on")
        if len(stats_by_size) > 1:
            raise InputError("the training rows differ in their number of features")
        stats = stats_by_size[0]["summary"]
        variance_correction = (stats["count"] - 1) / stats["count"]
        centers, spreads = [], []
        for mean, variance, min_value, max_value in zip(*stats[1:]):
            if not math.isfinite(mean + variance):
                raise InputError(
                    f"feature {len(centers)} has missing or infinite values"
                )
            is_constant = min_value == max_value or variance <= 0
            centers.append(float(min_value if is_constant else mean))
            spreads.append(
                1.0 if is_constant else math.sqrt(variance * variance_correction)
            )
        return cls(tuple(centers), tuple(spreads))

    def is_close_to(self, other: Scaler) -> bool:
        """Return whether two scalers match within the rounding error of refitting the same data."""
        params = self.centers + self.spreads
        other_params = other.centers + other.spreads
        return len(params) == len(other_params) and all(
            math.isclose(a, b, abs_tol=1e-12) for a, b in zip(params, other_params)
        )

    def scaled(self, features: Column) -> Column:
        """Return an expression that standardises a feature vector."""
        centers = array_literal(self.centers, "double")
        spreads = array_literal(self.spreads, "double")
        return F.transform(
            features, lambda value, index: (value - centers[index]) / spreads[index]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with its standardised values."""
        return df.withColumn("features", self.scaled(col("features")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler as a table in ``folder``."""
        rows = zip(range(len(self.centers)), self.centers, self.spreads)
        table = create_small_df(
            spark, rows, "feature_no bigint, center double, spread double"
        )
        write_table(table.coalesce(1), folder, _SCALER_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaler:
        """Load the scaler saved in ``folder``."""
        table = read_table(spark, files.join(folder, _SCALER_TABLE))
        rows = collect_at_most(table, MAX_FEATURES, "features")
        rows.sort(key=lambda row: row["feature_no"])
        return cls(
            tuple(row["center"] for row in rows), tuple(row["spread"] for row in rows)
        )


def pooled_feature_moments(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean and population standard deviation of all ``features`` values per group."""
    exploded = df.select(*keys, explode("features").alias("cell"))
    return exploded.groupBy(*keys).agg(
        avg("cell").alias("scaled_mean"), stddev_pop("cell").alias("scaled_std")
    )
