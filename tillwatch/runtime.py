"""Cluster runtime helpers: shared scratch directories, checkpointing, caching and size checks."""

from __future__ import annotations

import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, reduce
from operator import add
from typing import Any

from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillwatch.errors import InputError
from tillwatch.sources import files

MAX_BROADCAST_ROWS = 2_000_000
MAX_CONCURRENT_ACTIONS = 12

_MERGE_FAN_IN = 32


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a folder that goes when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = files.join(
            tempfile.gettempdir(), f"tillwatch-{uuid.uuid4().hex}"
        )
        files.create_temp_dir(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = files.join(
        ensure_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def sum_partition_results(rows: RDD, partition_fn: Callable[[Iterable], list]) -> Any:
    """Sum the results of ``partition_fn``, which must return one item per partition.

    With many partitions, ``treeReduce`` merges the partial results on the executors.
    """
    num_partitions = rows.getNumPartitions()
    if num_partitions <= _MERGE_FAN_IN:
        return reduce(
            add, rows.context.runJob(rows, partition_fn, range(num_partitions))
        )
    return rows.mapPartitions(partition_fn).treeReduce(
        add, math.ceil(math.log(num_partitions, _MERGE_FAN_IN))
    )


class PickleCachedFunction:
    """A wrapper that pickles a function once, even if thousands of jobs send it to executors."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __call__(self, *args: Any) -> Any:
        return self.function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

    @cached_property
    def _pickled(self) -> bytes:
        return cloudpickle.dumps(self.function)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Unless ``rows`` gives an upper bound, ``df`` is counted, so it should be materialized or cached.
    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return broadcast(df) if (df.count() if rows is None else rows) <= max_rows else df
