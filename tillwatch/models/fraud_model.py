"""A classifier bundled with the scaler used to train it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from tillwatch.errors import InputError
from tillwatch.functions.columns import prevent_inlining
from tillwatch.models.linear import LinearClassifier
from tillwatch.models.trees import TreeClassifier
from tillwatch.operators.metrics import DEFAULT_THRESHOLD, predicted_label
from tillwatch.operators.scaling import Scaler
from tillwatch.runtime import run_concurrently
from tillwatch.sources import files
from tillwatch.sources.stage import Stage, resolve_completed_stage
from tillwatch.sources.tables import (
    build_feature_names_table,
    read_feature_names,
    read_table,
    write_table,
)

BEST_MODEL_FOLDER = "best"

Classifier = LinearClassifier | TreeClassifier


@dataclass(frozen=True)
class FraudModel:
    """Scores and explains rows with unscaled ``features``.

    The model is saved as plain tables of linear terms or tree nodes. These can be queried with
    SQL, and externally trained models can be exported to the same format.
    """

    classifier: Classifier
    scaler: Scaler | None = None

    @property
    def feature_names(self) -> Sequence[str]:
        """The feature names, in input vector order."""
        return self.classifier.feature_names

    def for_rows_scaled_by(self, scaler: Scaler | None) -> FraudModel:
        """Return a model for rows already scaled by ``scaler``, which must match this model's."""
        if scaler is None:
            return self
        if self.scaler is None or not self.scaler.is_close_to(scaler):
            raise InputError(
                "the rows were standardised by another scaler than the model's"
            )
        return replace(self, scaler=None)

    def score(self, df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Add ``margin`` (log-odds), ``score`` (fraud probability) and ``prediction``."""
        return (
            df.withColumn("_inputs", self._inputs())
            .withColumn(
                "margin", prevent_inlining(self.classifier.margin(col("_inputs")))
            )
            .withColumn("score", 1 / (1 + exp(-col("margin"))))
            .withColumn("prediction", predicted_label(threshold))
            .drop("_inputs")
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add per-feature ``contributions`` and ``base_value``, which sum to the margin."""
        contributions, base_value = self.classifier.attribute(df, self._inputs())
        return df.withColumns(
            {"contributions": contributions, "base_value": lit(base_value)}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, creating folders as needed and overwriting any existing model."""
        tables = {
            "classifier": self.classifier.to_table(spark).coalesce(1),
            "feature_names": build_feature_names_table(spark, self.feature_names),
        }
        writes = [
            partial(write_table, table, folder, name) for name, table in tables.items()
        ]
        if self.scaler is not None:
            writes.append(partial(self.scaler.save, spark, folder))
        with Stage(spark, folder).running(has_scaler=self.scaler is not None):
            run_concurrently(spark, *writes)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, feature_names: Sequence[str] | None = None
    ) -> FraudModel:
        """Load a saved model, a training run's best model, or a standalone node or term table.

        ``feature_names`` gives the feature order of the input vectors.
        """
        if not Stage(spark, path).was_started():
            return cls(_read_classifier(spark, path, feature_names))
        stage = resolve_completed_stage(spark, path, BEST_MODEL_FOLDER)
        has_scaler = stage.require_finished()["details"].get("has_scaler")
        saved_names = read_feature_names(
            spark, files.join(stage.folder, "feature_names")
        )
        if feature_names is not None and tuple(feature_names) != saved_names:
            raise InputError(
                f"the model in {stage.folder} was trained on other features"
            )
        return cls(
            _read_classifier(
                spark, files.join(stage.folder, "classifier"), saved_names
            ),
            Scaler.load(spark, stage.folder) if has_scaler else None,
        )

    def _inputs(self) -> Column:
        features = col("features")
        return features if self.scaler is None else self.scaler.scaled(features)


def _read_classifier(
    spark: SparkSession, path: str, feature_names: Sequence[str] | None
) -> Classifier:
    table = read_table(spark, path)
    classifier_cls = (
        LinearClassifier if "coefficient" in table.columns else TreeClassifier
    )
    return classifier_cls.from_table(table, feature_names)
