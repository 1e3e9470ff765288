import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    NOON,
    brute_force_counts,
    make_df,
    collect_as_dict,
    make_purchase,
    purchases,
    ranges,
    collect_sorted_rows,
    update,
    make_updates_df,
)
from tillwatch.errors import InputError
from tillwatch.operators.geo import CountryLookup
from tillwatch.operators.velocity import DAY
from tillwatch.plans.current_tables import CurrentPurchases, CurrentVelocities
from tillwatch.sources.keyed_table import KeyedTable


def make_key_value_df(spark, *rows):
    return make_df(spark, "key int, value string", *rows)


def test_upserts_keep_latest_value_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_changes=3)
    with pytest.raises(InputError, match="no table"):
        table.read()
    expected = {}
    for step in range(5):
        updates = {0: f"v{step}", step + 1: None}
        table.upsert(make_key_value_df(spark, *updates.items()))
        expected |= updates
        assert collect_sorted_rows(table.read()) == list(expected.items())
    assert collect_sorted_rows(table.read(as_of=1)) == [(0, "v1"), (1, None), (2, None)]
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(make_key_value_df(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.upsert(
            table.read().withColumn("value", raise_error(lit("stop")).cast("string"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.upsert(make_key_value_df(spark, (1, "new")))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_small_batch_reads_and_compacts_only_affected_partition(spark, tmp_path):
    current = CurrentPurchases(
        spark, tmp_path, CountryLookup.build(ranges(spark)).stored()
    )
    current.table = replace(current.table, max_changes=2)
    current.start(purchases(spark, *map(make_purchase, range(40))), rows_per_part=10)
    # Corrupt all other partitions to verify that the merge doesn't read them.
    other_partition_files = {
        path: path.read_bytes() for path in tmp_path.glob("*/part=[013]/*.parquet")
    }
    for path in other_partition_files:
        path.write_bytes(b"damaged")
    for hour in (1, 2):
        current.merge(make_updates_df(spark, update(hour, hour, txn_id=25, age=hour)))
    for path, content in other_partition_files.items():
        path.write_bytes(content)

    written_partitions = sorted(
        f"{p.parent.name[9:]}/{p.name}" for p in tmp_path.glob("*[12]-*/part=*")
    )
    assert len(other_partition_files) == 3
    assert written_partitions == [
        "1-changes/part=2",
        "2-changes/part=2",
        "2-snapshot/part=2",
    ]
    assert collect_as_dict(current.table.read(), "txn_id", "age") == dict.fromkeys(
        range(40), 30
    ) | {25: 2}
    unused_partitions = ["0000000000-snapshot/part=2", "0000000001-changes/part=2"]
    assert current.table.unused_folders(keep_commits=1) == [
        str(tmp_path / name) for name in unused_partitions
    ]


def test_upsert_moves_row_between_partitions_and_back(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["key"], split_by="length(value)", max_changes=2
    )
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b")))
    for value in ("long", None, "c", "long", "long"):
        table.upsert(
            make_key_value_df(spark, (1, value)), moved=table.read().filter("key = 1")
        )
        assert collect_sorted_rows(table.read()) == [(1, value), (2, "b")]
    assert collect_sorted_rows(table.read({1, 7})) == [(2, "b")]


UPDATES = [
    update(9, 1, txn_id=1, label=1),
    update(3, 2, txn_id=1, ip_address=float("nan")),
    update(4, 2, txn_id=1, ip_address=25.0, label=None),
    update(5, 0, txn_id=3, ip_address=float("nan")),
]


@pytest.mark.parametrize(
    "batches", [[UPDATES + UPDATES], [UPDATES[2:], UPDATES[:2], UPDATES]]
)
def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, tmp_path, batches
):
    current = CurrentPurchases(
        spark, tmp_path, CountryLookup.build(ranges(spark)).stored()
    )
    for batch in batches:
        current.start(
            purchases(spark, make_purchase(1), make_purchase(2), make_purchase(2))
        )
        current.merge(make_updates_df(spark, *batch))
    columns = ("txn_id", "ip_address", "class", "country", "last_update_id")
    assert collect_sorted_rows(current.table.read(), *columns) == [
        (1, 25.0, None, "Borland", 4),
        (2, 15.5, 0, "Aland", None),
        (3, None, 0, "Unknown", 5),
    ]


def test_incremental_refresh_matches_full_recompute_and_returns_changes(
    spark, tmp_path
):
    rng = random.Random(12)

    def sample_user_and_time():
        time = (
            None
            if rng.random() < 0.05
            else NOON + timedelta(hours=6 * rng.randrange(60))
        )
        return {"user_id": rng.choice([1, 1, 1, 2, 3, None]), "purchase_time": time}

    def recompute_counts(state):
        return brute_force_counts(
            [(n, *fields.values()) for n, fields in state.items()], DAY
        )

    state = {n: sample_user_and_time() for n in range(200)}
    current = CurrentVelocities(spark, tmp_path)
    current.start(
        purchases(spark, *[make_purchase(n, **fields) for n, fields in state.items()])
    )
    batches = []
    for hour in (1, 2):
        updates = {
            n: sample_user_and_time()
            for n in [0, *rng.sample(range(200), 6), 200 + hour]
        }
        batches.append(
            make_updates_df(
                spark, *[update(n, hour, n, **fields) for n, fields in updates.items()]
            )
        )
        old_counts, new_counts = recompute_counts(state), recompute_counts(
            state := state | updates
        )
        expected_changes = [
            (n, old_counts.get(n), count)
            for n, count in new_counts.items()
            if old_counts.get(n) != count
        ]
        assert collect_sorted_rows(current.refresh(batches[-1])) == expected_changes
        assert (
            collect_as_dict(current.table.read(), "txn_id", "txn_count_24h")
            == new_counts
        )

    assert current.refresh(batches[0].union(batches[1])).count() == 0
    assert current.table.last_commit() == 2
