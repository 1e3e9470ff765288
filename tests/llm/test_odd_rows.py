"""Tests that transforms handle nulls, long texts, duplicates, column conflicts and empty tables."""

import pytest

from tests.llm.support import (
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df
from tillwatch.llm import quality, sharding
from tillwatch.llm.decontamination import find_overlaps
from tillwatch.llm.jaccard_join import similarity_classes
from tillwatch.llm.mixing import Mixture, with_tokens_and_topic
from tillwatch.llm.secret_scan import find_secrets
from tillwatch.llm.substring_dedup import deduplicate_substrings
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.toxicity import ToxicityModel


def shard(docs):
    return sharding.compute_placement(docs, shards=2)


def decontaminate(docs):
    benchmark_df = make_df(
        docs.sparkSession, "item_id int, text string", (1, generate_text(2, 20))
    )
    return find_overlaps(docs, benchmark_df)


def score(docs):
    return ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    ).score(docs)


def mix(docs):
    enriched_df = with_tokens_and_topic(docs)
    return Mixture.fit(enriched_df, max_sweeps=4).draw(enriched_df)


ROW_LEVEL_TRANSFORMS = [
    quality.build_ledger,
    deduplicate_substrings,
    find_secrets,
    count_tokens,
    score,
    mix,
]
DOCUMENT_LEVEL_TRANSFORMS = [shard, similarity_classes, decontaminate]


@pytest.mark.parametrize("operator", ROW_LEVEL_TRANSFORMS + DOCUMENT_LEVEL_TRANSFORMS)
def test_returns_one_result_per_row_or_document(spark, operator):
    docs = with_conflicting_columns(make_edge_case_corpus(spark))
    expected_df = (
        docs
        if operator in ROW_LEVEL_TRANSFORMS
        else docs.select("doc_id", "text").distinct()
    )
    result_df = operator(docs)
    empty_df = operator(with_conflicting_columns(make_corpus(spark, [])))
    assert len(result_df.collect()) == expected_df.count()
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


@pytest.mark.parametrize("operator", ROW_LEVEL_TRANSFORMS + DOCUMENT_LEVEL_TRANSFORMS)
def test_handles_corpus_of_only_null_and_blank_texts(spark, operator):
    assert (
        len(operator(make_corpus(spark, [None, "", " "], partitions=1)).collect()) == 3
    )
