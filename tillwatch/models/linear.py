"""A logistic regression model evaluated with column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size, zip_with

from tillwatch.errors import InputError
from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.functions.columns import array_literal, array_sum, sum_columns
from tillwatch.sources import schemas
from tillwatch.sources.tables import MAX_FEATURES

INTERCEPT = "(intercept)"

# An unrolled sum is fastest, until its generated code is too large for the JVM's JIT compiler.
_MAX_INLINE_TERMS = 40


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model with margin ``intercept + sum(coefficient * (value - center) / spread)``."""

    feature_names: Sequence[str]
    centers: Sequence[float]
    spreads: Sequence[float]
    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def from_table(
        cls, terms: DataFrame, feature_names: Sequence[str] | None = None
    ) -> LinearClassifier:
        """Load a table of terms in ``feature_names`` order, or sorted by name if omitted."""
        terms = schemas.conform_to_schema(
            terms, schemas.LINEAR_TERMS, "the table of terms"
        )
        by_name = {
            row["term"]: row
            for row in collect_at_most(terms, MAX_FEATURES + 1, "terms")
        }
        if INTERCEPT not in by_name:
            raise InputError(f"the table of terms has no {INTERCEPT}")
        intercept = by_name.pop(INTERCEPT)["coefficient"]
        names = tuple(sorted(by_name) if feature_names is None else feature_names)
        schemas.require_columns(names, by_name, "the feature list")
        defaults = {"center": 0.0, "spread": 1.0, "coefficient": 0.0}
        columns = [
            tuple(by_name.get(name, defaults)[key] for name in names)
            for key in defaults
        ]
        return cls(names, *columns, intercept)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a table of terms with one row per feature and one for the intercept."""
        rows = [
            *zip(self.feature_names, self.centers, self.spreads, self.coefficients),
            (INTERCEPT, 0.0, 1.0, self.intercept),
        ]
        return create_small_df(spark, rows, schemas.to_ddl(schemas.LINEAR_TERMS))

    def margin(self, features: Column) -> Column:
        """Return the log-odds of fraud."""
        if len(self.coefficients) <= _MAX_INLINE_TERMS:
            terms = enumerate(zip(self._slopes, self.centers))
            return self.intercept + sum_columns(
                slope * (features[i] - center) for i, (slope, center) in terms
            )
        return self.intercept + array_sum(self._effects(features, self.centers))

    def attribute(self, df: DataFrame, features: Column) -> tuple[Column, float]:
        """Return contributions relative to the feature means of ``df``, and the mean margin."""
        mean = Summarizer.mean(array_to_vector(features))
        summary = df.groupBy(size("features")).agg(mean).first()
        means = self.centers if summary is None else summary[1].toArray().tolist()
        shifts = (
            slope * (avg - center)
            for slope, avg, center in zip(self._slopes, means, self.centers)
        )
        return self._effects(features, means), self.intercept + math.fsum(shifts)

    @property
    def _slopes(self) -> list[float]:
        return [
            weight / spread for weight, spread in zip(self.coefficients, self.spreads)
        ]

    def _effects(self, features: Column, baseline: Sequence[float]) -> Column:
        terms = array_literal(zip(self._slopes, baseline), "array<double>")
        return zip_with(
            features, terms, lambda value, term: term[0] * (value - term[1])
        )
