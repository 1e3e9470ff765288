"""Array helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")

SLICE_BYTES = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about 1 MiB of ``text`` each, to keep work arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES))
        for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_texts(
    texts: DataFrame,
    func: Callable[..., pa.RecordBatch],
    schema: str,
    *shared_args: object,
) -> DataFrame:
    """Apply ``func(batch, *shared_args)`` to each slice; ``shared_args`` must fit a broadcast."""
    load_args = broadcast_value(texts.sparkSession, shared_args)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        args = None
        for batch in slice_batches(batches):
            args = args or load_args()
            yield func(batch, *args)

    return texts.mapInArrow(map_partition, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[..., np.ndarray], *shared_args: object
) -> DataFrame:
    """Filter rows by ``predicate(texts, *shared_args)``, in one pass without a shuffle.

    Only the ``text`` column leaves the JVM. Because the result is evaluated lazily by the caller,
    a small Arrow batch size is set on the session unless one is already configured.
    """
    spark = docs.sparkSession
    load_args = broadcast_value(spark, shared_args)
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))

    def apply_predicate(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        args = None
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            args = args or load_args()
            yield pa.array(predicate(batch["text"], *args))

    return docs.filter(
        arrow_udf(apply_predicate, "boolean")(docs["text"].cast("string"))
    )


def broadcast_value(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` with its class definitions and return a loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor; the first is always true."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array into row indices and values, treating null lists as empty."""
    return (
        sizes_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
