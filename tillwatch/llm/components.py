"""Connected components by alternating large-star and small-star rounds.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each round computes
per-node minima, with partial aggregation before the shuffle, and joins them back, relying on
adaptive query execution to split skewed keys. No task ever collects a node's adjacency list, and
even a long chain converges in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tillwatch.functions.columns import explode_rows
from tillwatch.llm.corpus import broadcast_if_fits, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest reachable node.

    The smallest node of each component is omitted from the result. Self-loops, duplicate edges and
    edges with a null endpoint have no effect.
    """
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("lower")
    )
    current_edges = store(oriented_edges, "links")
    while not _has_converged(current_edges):
        current_edges = store(_small_star(_large_star(current_edges)), "links")
    return current_edges.select("node", col("lower").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = edges.join(
        broadcast_if_fits(_min_neighbours(edges).toDF("lower", "lowest")),
        "lower",
        "left",
    )
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    min_neighbours = _min_neighbours(edges)
    siblings = edges.join(broadcast_if_fits(min_neighbours), "node").filter(
        "lower != lowest"
    )
    return (
        min_neighbours.union(siblings.select("lower", "lowest"))
        .toDF("node", "lower")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour.

    The result is materialised because Spark can't split a skewed join directly on an aggregation.
    """
    return store(edges.groupBy("node").agg(F.min("lower").alias("lowest")), "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        explode_rows(
            {"end": col("node"), "upper": True}, {"end": col("lower"), "upper": False}
        )
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("upper").alias("upper")
    )
    return degrees.filter("upper and degree > 1").count() == 0
