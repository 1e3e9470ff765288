"""Distributed k-nearest-neighbour search over feature vectors, without comparing all pairs.

1. A k-d tree built on a bounded sample partitions the space into cells. A cell too large for one
   task, such as one full of duplicates, is split into several blocks.
2. Each row searches its own block, which gives an upper bound on its true neighbours' distances.
3. The row is then routed only to other blocks whose bounding box is within that bound. Skewed
   blocks are salted and replicated, so each task receives a bounded number of queries.
4. The nearest candidates overall are returned. The sample affects performance, not the distances.

With dozens of independent features, no bounding box can be pruned and exact search becomes
quadratic. Probing partitions the space by centroids instead, and each row searches only its
nearest few cells.

Vectors are shuffled and stored in packed form, and are unpacked only inside a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tillwatch.errors import InputError
from tillwatch.functions.arrow import to_list_array, to_matrix, to_vectors
from tillwatch.functions.columns import random_bits, random_fraction
from tillwatch.operators.centroids import Centroids
from tillwatch.operators.kd_tree import TIE_MARGIN, KdTree, nearest
from tillwatch.operators.packing import PACKED_TYPE, SparseVectorCodec
from tillwatch.runtime import broadcast_if_small, materialize
from tillwatch.sources.schemas import conform_to_schema

_MIN_BLOCK_ROWS = 1024
_MAX_BLOCK_VALUES = 2**23
_MAX_SAMPLE_VALUES = 2**24
_SAMPLES_PER_CELL = 16
_SAMPLES_PER_CENTROID = 64
_ROUTES_PER_BATCH = 2**22
# A block id stores its cell id in the high bits.
_CELL_SHIFT = 32
_NEIGHBOURS_SCHEMA = "found array<struct<distance: double, neighbour_id: bigint>>"


@dataclass(frozen=True)
class SearchEffort:
    """Settings that trade accuracy for speed. The default is an exact search.

    With ``slack``, each distance is within a factor of ``1 + slack`` of the exact one. With
    ``probes``, a row searches at most ``probes * sqrt(number of cells)`` cells, so the fraction
    of rows it is compared with decreases as the dataset grows.
    """

    slack: float = 0.0
    probes: float = 0.0


EXACT = SearchEffort()
APPROXIMATE = SearchEffort(probes=3.0)


@dataclass(frozen=True)
class _Grid:
    """A partitioning of the feature space into cells, each split into one or more blocks."""

    cells: KdTree | Centroids
    blocks: dict[int, range]
    width: int

    @property
    def block_count(self) -> int:
        return sum(map(len, self.blocks.values()))

    def home_block(self, features: Column, salt: Column) -> Column:
        """Return each row's block id, using ``salt`` to choose among its cell's blocks."""

        def assign_blocks(vectors: pa.Array, salts: pa.Array) -> pa.Array:
            block_ids = np.empty(len(vectors), np.int64)
            bits = salts.to_numpy()
            for cell, rows in self.cells.home_leaves(to_matrix(vectors, self.width)):
                block_ids[rows] = self.blocks[cell].start + bits[rows] % len(
                    self.blocks[cell]
                )
            return pa.array(block_ids)

        return arrow_udf(assign_blocks, "bigint")(features, salt)

    def with_routes(
        self, queries_df: DataFrame, codec: SparseVectorCodec, slack: float
    ) -> DataFrame:
        """Add a ``routes`` column listing the blocks of all cells within each row's ``radius``."""
        batch_size = max(1, _ROUTES_PER_BATCH // self.block_count)

        def compute_routes(rows: pa.RecordBatch) -> pa.Array:
            query_rows = [np.empty(0, np.int64)]
            block_ids = [np.empty(0, np.int64)]
            points = codec.unpack(rows["features"])
            pruning_radius = (rows["radius"].to_numpy() + TIE_MARGIN) / (1 + slack)
            for cell, nearby_rows in self.cells.leaves_within(points, pruning_radius):
                query_rows.append(np.repeat(nearby_rows, len(self.blocks[cell])))
                block_ids.append(np.tile(self.blocks[cell], len(nearby_rows)))
            query_rows = np.concatenate(query_rows)
            block_ids = np.concatenate(block_ids)
            order = np.argsort(query_rows)
            return to_list_array(
                query_rows[order], pa.array(block_ids[order]), len(rows)
            )

        def route_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    rows = batch.slice(start, batch_size)
                    yield rows.append_column("routes", compute_routes(rows))

        schema = StructType([*queries_df.schema]).add("routes", ArrayType(LongType()))
        return queries_df.mapInArrow(route_partition, schema)


@dataclass(frozen=True)
class _BlockSearch:
    """Within-block and cross-block search passes, each listing a query's candidates in ``found``.

    The partition count is explicit because the work is far larger than the shuffle size suggests.
    """

    packing: SparseVectorCodec
    count: int
    slack: float
    tasks: int

    def at_home(self, assigned_df: DataFrame) -> DataFrame:
        """Find each row's nearest neighbours within its own block."""

        def search_block(members: pa.Table) -> pa.Table:
            neighbours = self._nearest(members, members, np.full(len(members), np.inf))
            return members.select(["block", "row_id", "features"]).append_column(
                "found", neighbours
            )

        schema = (
            f"block bigint, row_id bigint, features {PACKED_TYPE}, {_NEIGHBOURS_SCHEMA}"
        )
        return self._grouped(assigned_df, "block").applyInArrow(search_block, schema)

    def away(
        self, queries_df: DataFrame, members_df: DataFrame, *keys: str
    ) -> DataFrame:
        """Find neighbours within each query's ``radius`` in the blocks it was routed to."""

        def search_block(queries: pa.Table, members: pa.Table) -> pa.Table:
            if not (len(queries) and len(members)):
                queries = queries.slice(0, 0)
                members = members.slice(0, 0)
            neighbours = self._nearest(members, queries, queries["radius"].to_numpy())
            return pa.table({"row_id": queries["row_id"], "found": neighbours})

        cogrouped = self._grouped(queries_df, *keys).cogroup(
            self._grouped(members_df, *keys)
        )
        return cogrouped.applyInArrow(
            search_block, f"row_id bigint, {_NEIGHBOURS_SCHEMA}"
        )

    def _grouped(self, rows: DataFrame, *keys: str) -> GroupedData:
        return rows.repartition(self.tasks, *keys).groupBy(*keys)

    def _nearest(
        self, members: pa.Table, queries: pa.Table, radius: np.ndarray
    ) -> pa.Array:
        query_rows, ids, distances = nearest(
            self.packing.unpack(members["features"]),
            members["row_id"].to_numpy(),
            self.packing.unpack(queries["features"]),
            queries["row_id"].to_numpy(),
            radius,
            self.count,
            self.slack,
        )
        neighbours = pa.StructArray.from_arrays(
            [distances, ids], ["distance", "neighbour_id"]
        )
        return to_list_array(query_rows, neighbours, len(queries))


def nearest_neighbours(
    points: DataFrame,
    count: int = 5,
    effort: SearchEffort = EXACT,
    max_block_rows: int | None = None,
) -> DataFrame:
    """Find up to ``count`` nearest neighbours of each row by Euclidean distance, excluding itself.

    ``points`` must have a unique ``row_id`` and finite ``features``. It is scanned three times, so
    it should be persisted. The result has ``row_id``, ``neighbour_rank``, ``neighbour_id`` and
    ``distance``. Reported distances are always exact, but with an approximate ``effort`` some
    neighbours may not be the nearest.
    """
    points = conform_to_schema(
        points, {"row_id": "bigint", "features": "array<double>"}, "the points"
    )
    num_rows, width = _validate_and_get_shape(points)
    max_block_rows = max_block_rows or max(_MIN_BLOCK_ROWS, _MAX_BLOCK_VALUES // width)
    cores = points.sparkSession.sparkContext.defaultParallelism
    block_rows = min(max_block_rows, max(_MIN_BLOCK_ROWS, math.ceil(num_rows / cores)))
    if effort.probes:
        block_rows = min(max_block_rows, _MIN_BLOCK_ROWS)
    grid = _plan_grid(points, num_rows, width, block_rows, effort.probes, count)
    num_tasks = min(
        grid.block_count, max(cores, math.ceil(num_rows * width / _MAX_BLOCK_VALUES))
    )
    codec = SparseVectorCodec.fit(points, width)
    search = _BlockSearch(codec, count, effort.slack, num_tasks)

    block = grid.home_block(col("features"), random_bits("block", 0, "row_id"))
    assigned_df = points.withColumns(
        {"block": block, "features": codec.packed(col("features"))}
    )
    candidates_df = search.at_home(assigned_df)
    if grid.block_count > 1:
        in_block_df = materialize(candidates_df)
        grid = grid if effort.probes else _with_bounding_boxes(grid, in_block_df, codec)
        routed_df = _add_routes(in_block_df, grid, search)
        # Re-alias the columns to avoid ambiguity, since both sides of the cogroup share a source.
        members_df = in_block_df.select(
            [col(n).alias(n) for n in ("block", "row_id", "features")]
        )
        if num_rows > max_block_rows:
            salted_dfs = _salt_and_replicate_blocks(
                _visitors(materialize(routed_df)), members_df, max_block_rows
            )
            cross_block_df = search.away(*salted_dfs, "block", "lane")
        else:
            cross_block_df = search.away(_visitors(routed_df), members_df, "block")
        candidates_df = in_block_df.select("row_id", "found").unionByName(
            cross_block_df
        )

    rank = row_number().over(
        Window.partitionBy("row_id").orderBy("distance", "neighbour_id")
    )
    return (
        candidates_df.select("row_id", inline("found"))
        .select("row_id", rank.alias("neighbour_rank"), "neighbour_id", "distance")
        .filter(col("neighbour_rank") <= count)
    )


def _validate_and_get_shape(points: DataFrame) -> tuple[int, int]:
    """Check that all features are finite, and return the row and feature counts."""
    is_invalid = exists(
        "features", lambda value: value.isNull() | (F.abs(value) >= math.inf)
    )
    num_rows, width, num_invalid = points.agg(
        F.count("*"), F.max(F.size("features")), count_if(is_invalid)
    ).first()
    if num_invalid:
        raise InputError(
            f"{num_invalid} rows have a missing or infinite feature, and so no distance"
        )
    return num_rows, width or 1


def _plan_grid(
    points: DataFrame, rows: int, width: int, block_rows: int, probes: float, count: int
) -> _Grid:
    if rows <= block_rows:
        return _Grid(KdTree({}), {0: range(1)}, width)
    samples_per_cell = _SAMPLES_PER_CENTROID if probes else _SAMPLES_PER_CELL
    sample_fraction = min(
        1.0, samples_per_cell / block_rows, _MAX_SAMPLE_VALUES / width / rows
    )
    # Cast to float to drop the last digits of scaled values, which vary with summation order.
    sample_df = points.filter(
        random_fraction("grid", 0, "row_id") < sample_fraction
    ).select("row_id", col("features").cast("array<float>"))
    sample = to_matrix(sample_df.toArrow().sort_by("row_id")["features"], width).astype(
        np.float64
    )
    if probes and len(sample):
        cells = Centroids.fit(sample, samples_per_cell)
        # Keep only non-empty cells, so that probing ``count + 1`` cells finds enough rows.
        centres = cells.centres[[cell for cell, _ in cells.home_leaves(sample)]]
        cells = Centroids(
            centres, max(count + 1, math.ceil(probes * math.sqrt(len(centres))))
        )
    else:
        cells = KdTree.grow(sample, samples_per_cell)
    cell_sizes = {
        cell: len(members) for cell, members in cells.home_leaves(sample)
    } or {0: 1}
    blocks = {}
    for cell, size in cell_sizes.items():
        start = cell << _CELL_SHIFT
        blocks[cell] = range(
            start, start + max(1, round(size / sample_fraction / block_rows))
        )
    return _Grid(cells, blocks, width)


def _with_bounding_boxes(
    grid: _Grid, assigned_df: DataFrame, codec: SparseVectorCodec
) -> _Grid:
    """Return the grid with the exact bounding box of every cell.

    The sample size bounds the number of boxes collected to the driver.
    """

    def compute_corners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["block"].to_numpy() >> _CELL_SHIFT
            for cell in np.unique(cells):
                points = codec.unpack(batch["features"].filter(cells == cell))
                box = to_vectors(np.stack([points.min(0), points.max(0)]))
                yield pa.record_batch({"cell": np.full(2, cell), "features": box})

    schema = "cell bigint, features array<double>"
    corners_df = assigned_df.select("block", "features").mapInArrow(
        compute_corners, schema
    )
    min_max = Summarizer.metrics("min", "max").summary(array_to_vector(col("features")))
    cell_bounds = corners_df.groupBy("cell").agg(min_max).collect()
    boxes = {cell: (low.toArray(), high.toArray()) for cell, (low, high) in cell_bounds}
    return replace(grid, cells=grid.cells.with_boxes(boxes, grid.width))


def _add_routes(in_block_df: DataFrame, grid: _Grid, search: _BlockSearch) -> DataFrame:
    """Add ``routes``, dropping rows that already found enough duplicates in their own block."""
    radius = coalesce(get("found", search.count - 1)["distance"], lit(math.inf))
    queries_df = in_block_df.select(
        "block", "row_id", "features", radius.alias("radius")
    )
    return grid.with_routes(
        queries_df.filter(col("radius") > 0), search.packing, search.slack
    )


def _visitors(routed: DataFrame) -> DataFrame:
    """Explode ``routes`` into one query per other block that may contain a closer neighbour."""
    target_block = explode(array_remove("routes", col("block")))
    return routed.select(target_block.alias("block"), "row_id", "features", "radius")


def _salt_and_replicate_blocks(
    queries_df: DataFrame, members_df: DataFrame, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each block's queries with a ``lane`` column and replicate the block per salt value."""
    salt_counts_df = queries_df.groupBy("block").agg(
        ceil(F.count("*") / rows_per_salt).alias("lanes")
    )
    salt_counts_df = broadcast_if_small(materialize(salt_counts_df))
    salt = pmod(random_bits("lane", 0, "row_id"), col("lanes"))
    all_salts = explode(sequence(lit(0).cast("bigint"), col("lanes") - 1))
    return (
        queries_df.join(salt_counts_df, "block").withColumn("lane", salt).drop("lanes"),
        members_df.join(salt_counts_df, "block")
        .withColumn("lane", all_salts)
        .drop("lanes"),
    )
