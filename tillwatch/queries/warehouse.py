"""Access to warehouse tables and the base views shared across queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import default_feature_names
from tillwatch.models.splits import DatasetSplits
from tillwatch.operators.geo import geolocate
from tillwatch.operators.metrics import filter_valid_scores
from tillwatch.runtime import ensure_min_parallelism
from tillwatch.sources import files
from tillwatch.sources.tables import read_feature_names, read_table


@dataclass(frozen=True)
class Warehouse:
    """A directory with one Parquet file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path to a table."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self.spark, self.location(name))

    def shop_inputs(self) -> tuple[str, str]:
        """Return the paths to the raw purchases and the IP ranges."""
        return self.location("shop_transactions"), self.location("ip_ranges")

    def purchases(self, *columns: str) -> DataFrame:
        """Return deduplicated purchases.

        Rows sharing a ``txn_id`` are exact duplicates, so only the ID and ``columns`` are shuffled.
        """
        return self.table("shop_transactions").select("txn_id", *columns).distinct()

    def located_purchases(self, *columns: str) -> DataFrame:
        """Return deduplicated purchases with their IP address and country."""
        return geolocate(
            self.purchases("ip_address", *columns), self.table("ip_ranges")
        )

    def scores(self, *columns: str) -> DataFrame:
        """Return the valid logged scores, deduplicated."""
        scores_df = self.table("model_scores").select(
            "model_name", "txn_id", "class", "score", *columns
        )
        return filter_valid_scores(scores_df)

    def examples(self, split: str | None = None) -> DataFrame:
        """Return the prepared rows for ``split``, or for both splits by default."""
        df = self.table("model_rows")
        return ensure_min_parallelism(
            df if split is None else df.filter(col("split") == split)
        )

    def feature_names(self) -> tuple[str, ...]:
        """Return the feature names of the prepared rows, in vector order."""
        return read_feature_names(self.spark, self.location("model_features"))

    def unnamed_splits(self) -> DatasetSplits:
        """Return the splits with default feature names, for callers that don't need real ones."""
        return DatasetSplits.of(
            self.examples(), default_feature_names(self.table("model_rows"))
        )

    def saved_model(self, name: str = "tree_nodes") -> FraudModel:
        """Load a model from a table of tree nodes or linear terms to score the prepared rows."""
        return FraudModel.load(self.spark, self.location(name), self.feature_names())
