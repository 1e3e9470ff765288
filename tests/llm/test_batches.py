"""Tests that batched text filtering runs in a single pass and leaves rows unchanged."""

import pyarrow.compute as pc

from tests.llm.support import make_edge_case_corpus, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillwatch.llm.batches import BATCH_SETTING, filter_texts
from tillwatch.llm.corpus import store


def is_shorter(texts, limit):
    return pc.binary_length(texts).fill_null(0).to_numpy() < limit


def test_filter_preserves_edge_case_rows_without_shuffle(spark, capsys):
    docs = store(with_conflicting_columns(make_edge_case_corpus(spark)), "odd")
    filtered_df = filter_texts(docs, is_shorter, 300)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("text is null or octet_length(text) < 300")
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_filter_mask_aligns_with_rows_across_slices_and_batches(spark):
    text_expr = "repeat('x', int(id % 7 * 20000)) as text"
    docs = spark.range(400, numPartitions=1).selectExpr("id", text_expr)
    filtered_df = filter_texts(docs, is_shorter, 50_000)
    assert collect_sorted_rows(filtered_df, "id") == [
        (i,) for i in range(400) if i % 7 < 3
    ]


def test_filter_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "3m")
    filter_texts(store(session.sql("select 'a' as text"), "one"), is_shorter, 1)
    assert session.conf.get(BATCH_SETTING) == "3m"
