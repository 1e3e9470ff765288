"""Tests that Wu-Manber search finds the same benchmark n-grams as a brute-force search."""

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm.decontamination import drop_contaminated, find_overlaps
from tillwatch.llm.words import TokenizedTexts
from tillwatch.llm.wu_manber import PatternTable

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(0, 30)


@pytest.mark.parametrize("part_bytes", [10**6, 600])
def test_overlaps_match_brute_force_with_single_or_multiple_parts(spark, part_bytes):
    items = [
        (2, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (3, "One!"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "line one"), (6, "same " * 12), (7, "cödé"), (8, "Ünï\u00a0cödé")]
    items += [
        (100 + size, generate_text(size, size, vocabulary=2)) for size in range(4, 18)
    ]
    question_words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 300, vocabulary=2) for seed in range(50, 55)],
    ]
    texts += [
        generate_text(i, i * 9) + " " + "--".join(question_words[i : i + 10]).upper()
        for i in range(25)
    ]
    docs = make_corpus(spark, texts)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, *items)
    overlaps_df = find_overlaps(docs, benchmark_df, part_bytes=part_bytes)
    expected = brute_force.overlaps(dict(enumerate(texts)), items, 10)
    assert collect_by_id(overlaps_df, "n_words", "hit_words", "item_ids") == expected
    clean_df = drop_contaminated(docs, benchmark_df, part_bytes=part_bytes)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,)
        for doc_id, (_, hit_positions, _) in expected.items()
        if not hit_positions
    ]


def test_ngrams_do_not_match_across_document_boundaries(spark):
    question_words = QUESTION.split()
    texts = [" ".join(question_words[:9]), " ".join(question_words[9:18]), QUESTION]
    docs = make_df(spark, "doc_id bigint, text string", *enumerate(texts)).coalesce(1)
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, (1, QUESTION)))
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (1,)]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, [QUESTION]), make_df(spark, BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_search_uses_large_shifts_and_rejects_hash_collisions():
    question_tokens = TokenizedTexts.of(pa.array([QUESTION]))
    table = PatternTable.build(question_tokens, question_tokens.shingles(10)[1], 10)
    assert table.shifts.mean() > 7
    assert len(table.search(question_tokens, question_tokens.hashes())[0]) == 21
    unrelated_tokens = TokenizedTexts.of(pa.array([generate_text(1, 30)]))
    assert len(table.search(unrelated_tokens, question_tokens.hashes())[0]) == 0
