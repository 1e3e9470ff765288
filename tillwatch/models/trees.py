"""Boosted-tree classifier with distributed inference using Arrow UDFs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.functions.arrow import to_matrix, to_vectors
from tillwatch.models import tree_math
from tillwatch.models.tree_math import Node
from tillwatch.sources import schemas

# Limit the model size because it is sent to every executor.
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class TreeClassifier:
    """Tree ensemble whose margin is the sum of a row's leaf values across all trees."""

    feature_names: Sequence[str]
    roots: Sequence[Node]
    has_gains: bool = True

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, feature_names: Sequence[str] | None = None
    ) -> TreeClassifier:
        """Load a model from a node table, with feature vectors ordered by ``feature_names``.

        Defaults to only the features used by the trees, sorted by name.
        """
        has_gains = "gain" in nodes_df.columns
        missing_columns = [
            name for name in ("depth", "gain") if name not in nodes_df.columns
        ]
        nodes_df = nodes_df.withColumns(dict.fromkeys(missing_columns, lit(0)))
        nodes_df = schemas.conform_to_schema(
            nodes_df, schemas.TREE_NODES, "the table of nodes"
        )
        rows = collect_at_most(nodes_df, MAX_NODES, "nodes")
        rows_by_id = {(row["tree_id"], row["node_id"]): row for row in rows}
        splits = [row for row in rows if not row["is_leaf"]]
        used_features = sorted({row["feature"] for row in splits})
        names = tuple(used_features if feature_names is None else feature_names)
        schemas.require_columns(names, used_features, "the feature list")
        feature_indices = {name: index for index, name in enumerate(names)}

        def build_subtree(tree_id: int, node_id: int) -> Node:
            row = rows_by_id[tree_id, node_id]
            if row["is_leaf"]:
                return Node(row["cover"], row["leaf_value"])
            return Node(
                row["cover"],
                feature=feature_indices[row["feature"]],
                threshold=row["threshold"],
                gain=row["gain"],
                left=build_subtree(tree_id, row["left_id"]),
                right=build_subtree(tree_id, row["right_id"]),
            )

        child_cols = ("left_id", "right_id")
        root_keys = rows_by_id.keys() - {
            (row["tree_id"], row[col]) for row in splits for col in child_cols
        }
        return cls(
            names, tuple(build_subtree(*key) for key in sorted(root_keys)), has_gains
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per node."""
        rows, node_ids = [], count(1)

        def flatten_subtree(node: Node, tree_id: int, depth: int) -> int:
            node_id = next(node_ids)
            is_leaf = node.left is None
            feature_name, left_id, right_id = "", -1, -1
            if not is_leaf:
                feature_name = self.feature_names[node.feature]
                left_id, right_id = (
                    flatten_subtree(child, tree_id, depth + 1)
                    for child in (node.left, node.right)
                )
            node_fields = (node_id, tree_id, depth, is_leaf)
            split_fields = (feature_name, node.threshold, left_id, right_id)
            rows.append(
                (*node_fields, *split_fields, node.value, node.cover, node.gain)
            )
            return node_id

        for tree_id, root in enumerate(self.roots):
            flatten_subtree(root, tree_id, 0)
        nodes_df = create_small_df(
            spark, sorted(rows), schemas.to_ddl(schemas.TREE_NODES)
        )
        return nodes_df if self.has_gains else nodes_df.drop("gain")

    def margin(self, features: Column) -> Column:
        """Return the predicted log-odds of fraud."""
        roots = self.roots
        num_features = len(self.feature_names)

        def tree_margin(vectors: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(to_matrix(vectors, num_features).T)
            margins = np.zeros(len(vectors))
            for root in roots:
                margins += tree_math.predict_leaf_values(root, columns)
            return pa.array(margins)

        return arrow_udf(tree_margin, "double")(features)

    def attribute(self, df: DataFrame, features: Column) -> tuple[Column, float]:
        """Return exact per-feature Shapley values for the margin, and the base value.

        The baseline is the training distribution recorded in the node covers, so ``df`` is unused.
        """
        roots = self.roots
        num_features = len(self.feature_names)
        quadrature = tree_math.quadrature_rule(
            max(map(tree_math.tree_depth, roots), default=0)
        )

        def tree_shapley(vectors: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(to_matrix(vectors, num_features).T)
            shapley_values = np.zeros(columns.shape)
            for root in roots:
                tree_math.add_shapley_values(root, columns, quadrature, shapley_values)
            return to_vectors(shapley_values.T)

        base_value = math.fsum(map(tree_math.expected_value, roots))
        return arrow_udf(tree_shapley, "array<double>")(features), base_value
