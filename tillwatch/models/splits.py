"""Train and test splits produced by preprocessing for model training and explanation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from tillwatch.functions.columns import array_literal, quote_identifier
from tillwatch.operators.balancing import oversample
from tillwatch.operators.neighbours import EXACT, SearchEffort
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.splitting import SEED
from tillwatch.runtime import run_concurrently, ensure_min_parallelism
from tillwatch.sources import files, schemas
from tillwatch.sources.csv_files import CsvBatch, write_csv
from tillwatch.sources.stage import Stage, resolve_completed_stage
from tillwatch.sources.tables import (
    build_feature_names_table,
    read_feature_names,
    read_table,
    write_table,
)

SPLITS_FOLDER = "splits"


@dataclass(frozen=True)
class DatasetSplits:
    """Train and test examples (``row_id``, ``class``, ``features``) with their feature names.

    ``scaler`` is set once the splits are prepared: both are standardised by it, and the classes of
    ``train`` are balanced.
    """

    train: DataFrame
    test: DataFrame
    feature_names: Sequence[str]
    scaler: Scaler | None = None

    @classmethod
    def of(cls, examples: DataFrame, feature_names: Sequence[str]) -> DatasetSplits:
        """Split examples into train and test sets by their ``split`` column."""
        train, test = (
            examples.filter(col("split") == name).select("row_id", "class", "features")
            for name in ("train", "test")
        )
        return cls(train, test, feature_names)

    def prepared(
        self, seed: int = SEED, search_effort: SearchEffort = EXACT
    ) -> DatasetSplits:
        """Standardise both splits with a scaler fitted on ``train``, then oversample ``train``.

        Splits that are already prepared are returned unchanged.
        """
        if self.scaler is not None:
            return self
        scaler = Scaler.fit(self.train)
        balanced = oversample(
            scaler.transform(self.train), seed=seed, search=search_effort
        )
        return DatasetSplits(
            balanced, scaler.transform(self.test), self.feature_names, scaler
        )

    def save(self, folder: str, test_as_text: DataFrame | None = None) -> None:
        """Write each split as a table, plus a CSV copy of the test set with named columns.

        Pass ``test_as_text`` to skip formatting if the test features are already available as
        strings. Indicator features make rows wide and repetitive, so the tables are compressed
        with zstd and the CSV with gzip.
        """
        spark = self.train.sparkSession
        writes = [
            partial(write_table, self.train, folder, "train", compression="zstd"),
            partial(write_table, self.test, folder, "test", compression="zstd"),
            partial(
                write_table,
                build_feature_names_table(spark, self.feature_names),
                folder,
                "feature_names",
            ),
            partial(self._write_test_csv, test_as_text or self.test, folder),
        ]
        if self.scaler is not None:
            writes.append(partial(self.scaler.save, spark, folder))
        with Stage(spark, folder).running(prepared=self.scaler is not None):
            run_concurrently(spark, *writes)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, feature_names_path: str | None = None
    ) -> DatasetSplits:
        """Load saved splits, either directly or from a preprocessing output folder.

        If ``feature_names_path`` is given, ``path`` is instead read as a plain table of
        unprepared examples with a ``split`` column.
        """
        if feature_names_path is not None:
            examples = ensure_min_parallelism(read_table(spark, path, schemas.EXAMPLES))
            return cls.of(examples, read_feature_names(spark, feature_names_path))
        stage = resolve_completed_stage(spark, path, SPLITS_FOLDER)
        is_prepared = stage.require_finished()["details"].get("prepared")
        return cls(
            read_table(spark, files.join(stage.folder, "train")),
            read_table(spark, files.join(stage.folder, "test")),
            read_feature_names(spark, files.join(stage.folder, "feature_names")),
            Scaler.load(spark, stage.folder) if is_prepared else None,
        )

    def _write_test_csv(self, test: DataFrame, folder: str) -> None:
        feature_exprs = [
            f"features[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(self.feature_names)
        ]
        write_csv(
            test.selectExpr("row_id", "class", *feature_exprs),
            folder,
            "test_csv",
            "gzip",
        )


def read_test_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the test set from the named columns of its CSV copy.

    Unlike Spark's built-in reader, this distinguishes column names that differ only in case.
    """
    folder = resolve_completed_stage(spark, path, SPLITS_FOLDER).folder
    names = read_feature_names(spark, files.join(folder, "feature_names"))
    batch = CsvBatch.read(
        spark, files.join(folder, "test_csv"), ["row_id", "class", *names]
    )
    feature_indices = array_literal(
        [batch.header.index(name, 2) for name in names], "int"
    )
    fields = col("fields")
    return batch.fields().select(
        fields[0].cast("bigint").alias("row_id"),
        fields[1].cast("int").alias("class"),
        transform(feature_indices, lambda index: fields[index].cast("double")).alias(
            "features"
        ),
    )
