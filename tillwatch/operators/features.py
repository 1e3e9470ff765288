"""Feature engineering for fraud models, based on cleaned, geolocated purchases."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    greatest,
    hour,
    lit,
    posexplode,
    transform,
    weekday,
)

from tillwatch.errors import InputError
from tillwatch.functions.columns import array_literal, prevent_inlining
from tillwatch.functions.times import elapsed_seconds, time_column
from tillwatch.operators.encoding import MAX_CATEGORIES, OneHotEncoding
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.velocity import add_velocity
from tillwatch.runtime import run_concurrently

NUMERIC_FEATURES = (
    "purchase_value",
    "age",
    "time_since_signup",
    "hour_of_day",
    "day_of_week",
    "txn_count_24h",
)
PURCHASE_CATEGORIES = ("source", "browser", "sex")
CATEGORY_FEATURES = (*PURCHASE_CATEGORIES, "country")


def add_hour_and_weekday(purchases_df: DataFrame) -> DataFrame:
    """Add the purchase's ``hour_of_day`` and ``day_of_week`` (Monday is 0)."""
    time = time_column(purchases_df, "purchase_time")
    return purchases_df.withColumns(
        {"hour_of_day": hour(time), "day_of_week": weekday(time)}
    )


def add_signup_delay(purchases_df: DataFrame) -> DataFrame:
    """Add ``time_since_signup`` in seconds; 0 for a purchase dated before its signup."""
    signup_time, purchase_time = (
        time_column(purchases_df, name) for name in ("signup_time", "purchase_time")
    )
    return purchases_df.withColumn(
        "time_since_signup", elapsed_seconds(signup_time, purchase_time)
    )


def add_time_features(purchases_df: DataFrame) -> DataFrame:
    """Add all features derived from a row's signup and purchase timestamps."""
    return add_signup_delay(add_hour_and_weekday(purchases_df))


def hours_since_signup() -> Column:
    """Convert ``time_since_signup`` to hours for reporting."""
    return F.col("time_since_signup") / 3600


def add_numeric_features(purchases_df: DataFrame) -> DataFrame:
    """Add the time features and the 24-hour velocity."""
    return add_time_features(add_velocity(purchases_df))


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: six numeric features, then one-hot indicators by column and value.

    IDs, device, IP address, raw timestamps and the label are excluded. Rows are stored and
    shuffled in a compact form, with one index per categorical column instead of its indicators.
    """

    encoding: OneHotEncoding

    @classmethod
    def fit(
        cls,
        purchases_df: DataFrame,
        categorical_cols: Sequence[str] | None = None,
        max_categories: int = MAX_CATEGORIES,
    ) -> FeatureLayout:
        """Fit a layout on the given columns, defaulting to the ``CATEGORY_FEATURES`` present."""
        if categorical_cols is None:
            categorical_cols = [
                name for name in CATEGORY_FEATURES if name in purchases_df.columns
            ]
        return cls(OneHotEncoding.fit(purchases_df, categorical_cols, max_categories))

    @classmethod
    def covering(
        cls, names: Sequence[str], columns: Sequence[str] = CATEGORY_FEATURES
    ) -> FeatureLayout:
        """Build a layout with all named features; raise if one can't be derived from ``columns``."""
        categories = {}
        for name in filter(lambda name: name not in NUMERIC_FEATURES, names):
            column = max(
                (c for c in columns if name.startswith(f"{c}_")), key=len, default=None
            )
            if column is None:
                raise InputError(
                    f"the model's feature {name!r} can't be built from purchases"
                )
            categories.setdefault(column, []).append(name.removeprefix(f"{column}_"))
        return cls(OneHotEncoding(categories))

    @property
    def names(self) -> tuple[str, ...]:
        """Feature names in vector order."""
        return NUMERIC_FEATURES + self.encoding.names

    def add_vector(
        self, df: DataFrame, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the ``features`` vector to the output of :func:`add_numeric_features`.

        ``names`` selects and orders the features to match a saved model.
        """
        numeric_values = array(
            *[F.col(name).cast("double") for name in NUMERIC_FEATURES]
        )
        vector = concat(numeric_values, self.encoding.indicators())
        if names is None or tuple(names) == self.names:
            return df.withColumn("features", vector)
        indices = array_literal(map(self.names.index, names), "int")
        selected = transform(indices, lambda index: F.col("features")[index])
        return df.withColumn("features", prevent_inlining(vector)).withColumn(
            "features", selected
        )

    def compact(self) -> Column:
        """Build the compact ``features`` column from the output of :func:`add_numeric_features`."""
        columns = [*map(F.col, NUMERIC_FEATURES), *self.encoding.places()]
        return array(*[col.cast("double") for col in columns]).alias("features")

    def fit_scaler(self, compact_df: DataFrame) -> Scaler:
        """Fit a scaler for the expanded vectors, deriving indicator moments from category counts."""
        num_numeric = len(NUMERIC_FEATURES)
        features = F.col("features")
        category_indices = F.slice(
            features, num_numeric + 1, len(self.encoding.categories)
        )
        counts_df = (
            compact_df.select(posexplode(category_indices))
            .groupBy("pos", "col")
            .count()
        )
        numeric_scaler, counts = run_concurrently(
            compact_df.sparkSession,
            lambda: Scaler.fit(
                compact_df.select(F.slice(features, 1, num_numeric).alias("features"))
            ),
            lambda: {
                (col_idx, int(category_idx)): count
                for col_idx, category_idx, count in counts_df.collect()
            },
        )
        row_count = sum(count for (col_idx, _), count in counts.items() if col_idx == 0)
        means = tuple(
            counts.get((col_idx, category_idx + 1), 0) / row_count
            for col_idx, categories in enumerate(self.encoding.categories.values())
            for category_idx in range(len(categories))
        )
        stddevs = tuple(math.sqrt(mean * (1 - mean)) or 1.0 for mean in means)
        return Scaler(numeric_scaler.centers + means, numeric_scaler.spreads + stddevs)

    def keeping_zeros(self, scaler: Scaler) -> Scaler:
        """Return a copy of ``scaler`` that doesn't centre indicators, preserving sparsity.

        Models with an unconstrained intercept or threshold splits score the same with either one.
        """
        centers = scaler.centers[: len(NUMERIC_FEATURES)] + (0.0,) * len(
            self.encoding.names
        )
        return Scaler(centers, scaler.spreads)

    def expansion(
        self, scaler: Scaler, data_type: str = "double"
    ) -> Callable[[Column], Column]:
        """Return a function that expands compact features into the full standardised vector.

        A standardised indicator has only two values, so indicators are sliced from array literals.
        This also avoids formatting them per row when ``data_type`` is string.
        """
        centers = scaler.centers
        scales = scaler.spreads
        num_numeric = len(NUMERIC_FEATURES)
        levels = [
            [(x - center) / scale for center, scale in zip(centers, scales)]
            for x in (0, 1)
        ]
        offsets = list(
            accumulate(map(len, self.encoding.categories.values()), initial=num_numeric)
        )
        array_type = f"array<{data_type}>"
        numeric_scaler = Scaler(centers[:num_numeric], scales[:num_numeric])

        def expand(compact: Column) -> Column:
            # Scaling with a lambda prevents whole-stage codegen from fusing the slices below with
            # the rest of the stage into a single method too large for the JVM to compile.
            parts = [numeric_scaler.scaled(F.slice(compact, 1, num_numeric))]
            for position, (start, stop) in enumerate(pairwise(offsets), num_numeric):
                off_values, on_values = (
                    array_literal(level[start:stop], "double").cast(array_type)
                    for level in levels
                )
                category_idx = compact[position].cast("int")
                prefix_length = greatest(category_idx - 1, lit(0))
                parts += [
                    F.slice(off_values, 1, prefix_length),
                    F.slice(on_values, prefix_length + 1, category_idx - prefix_length),
                    F.slice(off_values, category_idx + 1, stop - start),
                ]
            return concat(*[part.cast(array_type) for part in parts])

        return expand
