"""Training data preparation queries: splits, folds, scaling and class balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.frames import union_with_label
from tillwatch.models.splits import DatasetSplits, read_test_csv
from tillwatch.operators import balancing, neighbours, splitting
from tillwatch.operators.scaling import Scaler
from tillwatch.queries.warehouse import Warehouse
from tillwatch.runtime import materialize, create_scratch_dir


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split labelled purchases 80/20 with exact stratification by class."""
    labelled_df = Warehouse(spark, sf_dir).purchases("class").dropna()
    return splitting.stratified_split(materialize(labelled_df), "txn_id")


def stratified_kfold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled, stratified folds."""
    train_df = Warehouse(spark, sf_dir).examples("train").select("row_id", "class")
    return splitting.stratified_folds(train_df, "row_id")


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a scaler on the training split, save and reload it, then standardise both splits."""
    warehouse = Warehouse(spark, sf_dir)
    scaler_dir = create_scratch_dir(spark, "scaler")
    Scaler.fit(warehouse.examples("train")).save(spark, scaler_dir)
    return Scaler.load(spark, scaler_dir).transform(warehouse.examples())


def split_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each split's fraud rate, oversampled counts, and scaled mean and standard deviation."""
    warehouse = Warehouse(spark, sf_dir)
    return balancing.summarise_splits(
        Scaler.fit(warehouse.examples("train")).transform(warehouse.examples())
    )


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight the training rows so that both classes have the same total weight."""
    train_df = Warehouse(spark, sf_dir).examples("train").select("row_id", "class")
    return balancing.add_class_weights(train_df)


def minority_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact five nearest same-class neighbours of each minority training row."""
    return neighbours.nearest_neighbours(_load_scaled_minority(spark, sf_dir))


def approx_minority_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate ``minority_neighbours`` by searching only the few nearest cells."""
    minority_df = _load_scaled_minority(spark, sf_dir)
    return neighbours.nearest_neighbours(minority_df, effort=neighbours.APPROXIMATE)


def smote_oversample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply SMOTE to the standardised training split; synthetic rows record both source row IDs."""
    balanced_df = balancing.oversample(_load_scaled_train(spark, sf_dir))
    return balanced_df.select(
        "row_id", "class", "base_id", "neighbour_id", "gap", "features"
    )


def processed_splits_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both splits and read them back the way downstream jobs do."""
    warehouse = Warehouse(spark, sf_dir)
    splits_dir = create_scratch_dir(spark, "splits")
    DatasetSplits.of(warehouse.examples(), warehouse.feature_names()).save(splits_dir)
    loaded = DatasetSplits.load(spark, splits_dir)
    split_dfs = {
        "train": loaded.train,
        "test": loaded.test,
        "test_csv": read_test_csv(spark, splits_dir),
    }
    return union_with_label(split_dfs, "store")


def _load_scaled_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    train_df = Warehouse(spark, sf_dir).examples("train")
    return Scaler.fit(train_df).transform(train_df)


def _load_scaled_minority(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(
        balancing.filter_minority_class(_load_scaled_train(spark, sf_dir))
    )
