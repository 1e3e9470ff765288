"""Logistic regression and gradient boosting learners, with overridable hyperparameters as fields.

Both use balanced class weights, which have no effect on data that is already balanced.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from operator import mul

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, when

from tillwatch.errors import InputError
from tillwatch.functions.columns import array_literal
from tillwatch.models.boosting import boost
from tillwatch.models.linear import LinearClassifier
from tillwatch.models.trees import TreeClassifier
from tillwatch.operators.balancing import balanced_weight, count_by_class, example_id
from tillwatch.operators.binning import bin_edges, bin_numbers
from tillwatch.operators.sparse_vectors import shifted_vectors, sparsifying_shifts
from tillwatch.operators.splitting import SEED
from tillwatch.runtime import cached, run_concurrently, materialize, create_scratch_dir
from tillwatch.sources import files

# Fitting makes thousands of passes, so a task should amortise its overhead yet fit in memory. The
# task count sets the summation order, so it depends only on the data, never on the cluster.
_MIN_VALUES_PER_TASK = 2**21
_MAX_VALUES_PER_TASK = 2**24
_TARGET_TASKS = 256
# Above this many values per task, repartitioning is worth the shuffle.
_CROWDED_TASK_VALUES = 2**26
# At every level of every tree, each task shuffles full histograms regardless of its row count.
_TARGET_BOOSTING_TASKS = 12
# Every task carries the lineage back to the last checkpoint of the predictions.
_TREES_PER_CHECKPOINT = 8
# Spark ML samples maxBins^2 rows to find split thresholds, and this is the largest value it allows.
# The input is already binned, so it recovers exactly the existing bins.
_NATIVE_BINS = 46_340
# Spark ML's boosting is cheaper per pass, while boosting on packed rows is far cheaper per value.
_MAX_NATIVE_BOOSTING_VALUES = 2**20


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises half the squared L2 norm of the weights plus ``c`` times the weighted log loss."""

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-10

    def fit(self, train: DataFrame, feature_names: Sequence[str]) -> LinearClassifier:
        """Fit on standardised examples.

        On large datasets, indicator features are shifted to make the vectors sparse. The
        unregularised intercept absorbs the shift.
        """
        class_counts = _require_two_classes(train)
        num_features = len(feature_names)
        num_rows = sum(class_counts.values())
        weight = balanced_weight(class_counts)
        num_values = num_rows * num_features
        shifts = (
            sparsifying_shifts(train, num_features)
            if min_task_count(num_values) > 1
            else []
        )
        if shifts:
            num_tasks = _task_count(num_rows * (shifts.count(0) + 1))
            partitioned = shifted_vectors(train, shifts).repartition(
                max(num_tasks, min_task_count(num_values))
            )
            instances = partitioned.withColumn("weight", weight).withColumnRenamed(
                "class", "label"
            )
        else:
            partitioned = repartition_by_vector_size(train, num_values).coalesce(
                _task_count(num_values)
            )
            instances = _to_ml_instances(partitioned, weight)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.c * num_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        # Spark ML plans its input twice; cache to build and shuffle the sparse vectors only once.
        with cached(instances) if shifts else nullcontext():
            fitted = estimator.fit(instances)
        coefficients = tuple(fitted.coefficients.toArray().tolist())
        identity_scaling = (0.0,) * len(coefficients), (1.0,) * len(coefficients)
        intercept = fitted.intercept - math.fsum(map(mul, coefficients, shifts))
        return LinearClassifier(
            tuple(feature_names), *identity_scaling, coefficients, intercept
        )


@dataclass(frozen=True)
class BoostedLearner:
    """Gradient-boosted trees that split on roughly ``bins`` quantile bins per feature.

    Features that can't leave ``min_leaf_rows`` on both sides of any split, such as indicators of
    rare categories, are excluded. A ``feature_share`` fraction of the rest is sampled per split.
    The first tree has full weight; only later trees are shrunk by the ``learning_rate``.
    """

    trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    row_share: float = 1.0
    bins: int = 255
    seed: int = SEED

    def fit(self, train: DataFrame, feature_names: Sequence[str]) -> TreeClassifier:
        """Fit on scaled or unscaled examples, reproducibly across partitionings and clusters."""
        spark = train.sparkSession
        class_counts, edges = run_concurrently(
            spark,
            partial(_require_two_classes, train),
            partial(bin_edges, train, self.bins, self.min_leaf_rows),
        )
        if sum(class_counts.values()) * len(edges) > _MAX_NATIVE_BOOSTING_VALUES:
            roots = boost(train, len(feature_names), edges, class_counts, self)
            return TreeClassifier(tuple(feature_names), roots)
        edges = edges or {0: []}
        binned = bin_numbers(col("features"), edges, len(feature_names))
        fitted = self.fit_native(
            train.withColumn("features", binned), len(edges), class_counts
        )
        nodes = extract_node_table(
            spark, fitted, [feature_names[index] for index in edges]
        )
        feature_edges = get(
            array_literal(edges.values(), "array<double>"), col("feature_no")
        )
        threshold = get(feature_edges, col("threshold").cast("int"))
        return TreeClassifier.from_table(
            nodes.withColumn("threshold", threshold), feature_names
        )

    def fit_native(
        self, train: DataFrame, width: int, sizes: Mapping[int, int] | None = None
    ) -> GBTClassificationModel:
        """Fit on low-cardinality features and return the native Spark ML model."""
        sizes = sizes or _require_two_classes(train)
        weight = when(col("class") == 1, sizes[0] / sizes[1]).otherwise(1.0)
        num_tasks = _task_count(sum(sizes.values()) * width, _TARGET_BOOSTING_TASKS)
        ordered = _in_fixed_order(train, num_tasks)
        return GBTClassifier(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_share)),
            subsamplingRate=self.row_share,
            maxBins=_NATIVE_BINS,
            seed=self.seed,
            checkpointInterval=_TREES_PER_CHECKPOINT,
        ).fit(materialize(_to_ml_instances(ordered, weight)))


Learner = LogisticLearner | BoostedLearner


def default_feature_names(examples: DataFrame) -> tuple[str, ...]:
    """Generate the names ``feature_0``, ``feature_1``, ... for examples with unnamed features."""
    first_row = examples.select(size("features")).first()
    return tuple(
        f"feature_{index}" for index in range(first_row[0] if first_row else 0)
    )


def min_task_count(num_values: int) -> int:
    """Return the number of tasks needed to hold vectors totalling ``num_values`` elements."""
    return math.ceil(num_values / _CROWDED_TASK_VALUES)


def repartition_by_vector_size(rows: DataFrame, num_values: int) -> DataFrame:
    """Repartition ``rows`` if needed to hold vectors totalling ``num_values`` elements.

    Spark sizes partitions by bytes on disk, a poor estimate of the vectors cached during fitting.
    """
    num_tasks = min_task_count(num_values)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and rows.rdd.getNumPartitions() < num_tasks
        else rows
    )


def extract_node_table(
    spark: SparkSession, fitted: GBTClassificationModel, feature_names: Sequence[str]
) -> DataFrame:
    """Extract the tree nodes of a Spark ML model, which exposes them only in its saved form.

    Its trees predict half the log-odds and its gains are per unit of weight, so both are rescaled.
    """
    model_path = files.join(create_scratch_dir(spark, "boosted-trees"), "model")
    fitted.write().session(spark).save(model_path)
    nodes = spark.read.parquet(files.join(model_path, "data")).select(
        "treeID", "nodeData.*"
    )
    is_leaf = col("leftChild") < 0
    tree_weight = array_literal(fitted.treeWeights, "double")[col("treeID")]
    return nodes.select(
        col("id").alias("node_id"),
        col("treeID").alias("tree_id"),
        is_leaf.alias("is_leaf"),
        col("split.featureIndex").alias("feature_no"),
        get(array_literal(feature_names, "string"), col("split.featureIndex")).alias(
            "feature"
        ),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        col("leftChild").alias("left_id"),
        col("rightChild").alias("right_id"),
        (2 * tree_weight * col("prediction")).alias("leaf_value"),
        col("rawCount").alias("cover"),
        (col("gain") * col("impurityStats")[0]).alias("gain"),
    )


def _require_two_classes(train: DataFrame) -> Mapping[int, int]:
    class_counts = count_by_class(train)
    if set(class_counts) != {0, 1}:
        raise InputError(
            f"training needs rows of both classes, 0 and 1, but found {class_counts}"
        )
    return class_counts


def _task_count(num_values: int, target_tasks: int = _TARGET_TASKS) -> int:
    preferred_tasks = min(target_tasks, math.ceil(num_values / _MIN_VALUES_PER_TASK))
    return max(1, preferred_tasks, math.ceil(num_values / _MAX_VALUES_PER_TASK))


def _in_fixed_order(train: DataFrame, tasks: int) -> DataFrame:
    """Partition and sort by id for a deterministic order, since Spark ML samples by position."""
    with_ids = train.withColumn("_identity", example_id(train))
    return with_ids.repartition(tasks, "_identity").sortWithinPartitions("_identity")


def _to_ml_instances(train: DataFrame, weight: Column) -> DataFrame:
    vector = array_to_vector(col("features")).alias("features")
    return train.select(col("class").alias("label"), weight.alias("weight"), vector)
