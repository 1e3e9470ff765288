"""Tests for the corpus pipeline stages, individually and end to end."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_filter_removes_only_its_target_documents(spark, medium):
    benchmark_text = medium.table("benchmark").first().text
    clean_texts = [generate_text(seed, 150) for seed in range(10)]
    bad_docs_by_stage = {
        # Synthetic insult, written for this test.
        "toxicity": [(10, generate_text(10, 80) + " you worthless idiot")],
        "near_duplicates": [
            (11, clean_texts[0]),
            (12, apply_random_edits(clean_texts[1], 0, 2)),
        ],
        "decontamination": [(13, f"{generate_text(13, 80)} {benchmark_text}")],
    }
    docs = make_corpus(
        spark,
        clean_texts
        + [doc for bad_docs in bad_docs_by_stage.values() for doc in bad_docs],
    )
    for name, bad_docs in bad_docs_by_stage.items():
        remaining_texts = collect_by_id(
            STAGES[name](spark, docs, medium.folder), "text"
        )
        assert set(range(14)) - set(remaining_texts) == {
            doc_id for doc_id, _ in bad_docs
        }


def test_end_to_end_run_produces_clean_sharded_documents(spark, small):
    result_df = corpus_pipeline.run(spark, small.folder)
    input_df = small.table("documents")
    assert result_df.columns == [*input_df.columns, "shard", "slot"]
    assert set(collect_sorted_rows(result_df, *input_df.columns)) <= set(
        collect_sorted_rows(input_df)
    )
    texts = collect_by_id(result_df, "text")
    assert (
        len(texts)
        == len(set(collect_sorted_rows(result_df, "shard", "slot")))
        > input_df.count() / 4
    )
    assert not any(
        n_links
        for _, n_links, _ in brute_force.cluster_near_duplicates(texts, 5, 0.8).values()
    )
    overlaps = brute_force.overlaps(texts, small.table("benchmark").collect(), 10)
    assert not any(hit_positions for _, hit_positions, _ in overlaps.values())


@pytest.mark.parametrize("name", STAGES)
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, small, name):
    docs = with_conflicting_columns(make_edge_case_corpus(spark))
    columns = [
        c for c in docs.columns if name != "sharding" or c not in ("shard", "slot")
    ]
    result_df = STAGES[name](spark, docs, small.folder)
    assert result_df.columns[: len(columns)] == columns and len(
        result_df.columns
    ) == len(docs.columns)
    output_rows = set(collect_sorted_rows(result_df, *columns))
    input_rows = set(collect_sorted_rows(docs, *columns))
    assert output_rows and (
        output_rows <= input_rows if name == "mixing" else output_rows == input_rows
    )
    assert STAGES[name](spark, docs.limit(0), small.folder).count() == 0
