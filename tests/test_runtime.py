from types import SimpleNamespace

import pytest

from tests.support import get_physical_plan
from tillwatch import runtime
from tillwatch.errors import InputError
from tillwatch.frames import collect_at_most


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        runtime.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(runtime.ensure_checkpoint_dir(spark))


def test_cluster_requires_configured_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=stub_context, conf={})
        )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(InputError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")


@pytest.mark.parametrize(
    ("max_rows", "broadcast"), [(5_000_000, True), (4_999_999, False)]
)
def test_broadcasts_only_when_row_count_is_within_limit(spark, max_rows, broadcast):
    right_df = runtime.broadcast_if_small(spark.range(5_000_000), max_rows)
    assert (
        "Broadcast" in get_physical_plan(spark.range(10**9).join(right_df, "id"))
    ) == broadcast


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(2).count, lambda: "b") == [
        2,
        "b",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_sum_partition_results_includes_every_partition(spark, tasks):
    rdd = spark.sparkContext.parallelize(range(30), tasks)
    assert runtime.sum_partition_results(rdd, lambda partition: [sum(partition)]) == 435
