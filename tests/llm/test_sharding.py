"""Tests for k-d tree sharding: size balance, data locality and shard and slot numbering."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, make_corpus, generate_text
from tests.support import make_df, collect_as_dict, collect_sorted_rows
from tillwatch.errors import InputError
from tillwatch.llm import sharding


def bytes_by_shard(placement_df):
    return collect_as_dict(
        placement_df.groupBy("shard").agg(F.sum("size").alias("bytes")),
        "shard",
        "bytes",
    )


def test_shards_are_balanced_despite_source_skew_and_duplicates(spark):
    rng = random.Random(0)
    rows = [(doc_id, "copy " * 20, "en", "hot", 100) for doc_id in range(700)]
    for doc_id in range(700, 2100):
        text = generate_text(doc_id // 2, 1 + doc_id // 2 % 40)
        rows.append(
            (
                doc_id,
                text,
                rng.choice(["en", "de"]),
                rng.choice(["hot", "a", "b"]),
                doc_id,
            )
        )
    placement_df = sharding.compute_placement(
        make_df(spark, DOCUMENT_SCHEMA, *rows), target_bytes=50_000
    ).cache()
    sizes = bytes_by_shard(placement_df)
    assert (
        sorted(sizes)
        == list(range(math.ceil(sum(sizes.values()) / 50_000)))
        == [0, 1, 2, 3, 4]
    )
    assert max(sizes.values()) - min(sizes.values()) < 1000
    assignments = collect_by_id(placement_df, "shard", "slot")
    assert all(
        assignments[doc_id][0] == assignments[doc_id + 1][0]
        for doc_id in range(700, 2100, 2)
    )
    for shard in sizes:
        slots = sorted(
            slot
            for assigned_shard, slot in assignments.values()
            if assigned_shard == shard
        )
        assert slots == list(range(len(slots)))


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    # Documents at x = 0 have the same total size as those at the other three x values combined.
    cells = [(x, y) for x in range(4) for y in range(4)]
    rows = [(4 * x + y, f"{x}{y}".ljust(9 if x else 29), x, y) for x, y in cells]
    docs = make_df(spark, "doc_id bigint, text string, x int, y int", *rows)
    assignments = collect_by_id(
        sharding.compute_placement(docs.repartition(5), ["x", "y"], shards=4), "shard"
    )
    assert assignments == {4 * x + y: 2 * (x > 0) + (y > 1) for x, y in cells}


def test_handles_extreme_values_and_more_shards_than_documents(spark):
    values = [math.nan, math.inf, -1.7e308, 1.7e308, None]
    rows = [(doc_id, str(doc_id), value) for doc_id, value in enumerate(values)]
    placement_df = sharding.compute_placement(
        make_df(spark, "doc_id int, text string, x double", *rows), ["x"], 2
    )
    assert bytes_by_shard(placement_df) == dict.fromkeys(range(5), 2)
    assert collect_sorted_rows(
        sharding.compute_placement(make_corpus(spark, ["a"]), shards=3), "slot"
    ) == [(0,)]


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    docs = make_corpus(spark, [generate_text(seed, 9) for seed in range(50)])
    sharding.write_shards(
        sharding.with_shards(docs, sharding.compute_placement(docs, shards=2)), tmp_path
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *docs.columns
    ) == collect_sorted_rows(docs)
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert slots == list(range(len(slots)))


def test_rejects_unknown_dimensions(spark):
    with pytest.raises(InputError, match="colour"):
        sharding.compute_placement(make_corpus(spark, ["a"]), ["colour"])
