"""Tests that the token-group similarity join finds the same links as an all-pairs comparison."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillwatch.llm import jaccard_join, shingle_profiles
from tillwatch.llm.corpus import select_keyed_texts
from tillwatch.llm.group_pairs import open_pairs
from tillwatch.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tillwatch.llm.token_groups import TokenGroup

TOKEN_SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


def make_near_duplicate_texts():
    """Generate near and exact duplicates, a sliding-window chain, boilerplate and short texts."""
    base = generate_text(0, 120)
    chain = generate_text(1, 400).split()
    boilerplate = generate_text(2, 60)
    return [
        *EDGE_CASE_TEXTS * 2,
        *[apply_random_edits(base, seed, seed % 5) for seed in range(120)],
        base.upper(),
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 5)],
        *[f"{generate_text(seed, seed % 12)} {boilerplate}" for seed in range(10, 50)],
        *[generate_text(seed, 1 + seed % 14, vocabulary=2) for seed in range(80)],
    ]


@pytest.mark.parametrize(
    "width, threshold, group_sets", [(3, 0.9, 256), (5, 0.8, 7), (1, 0.5, 1)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, group_sets
):
    texts = make_near_duplicate_texts()
    clusters_df = similarity_classes(
        make_corpus(spark, texts), width, threshold, group_sets
    )
    expected = brute_force.cluster_near_duplicates(
        dict(enumerate(texts)), width, threshold
    )
    assert (
        collect_by_id(clusters_df, "n_shingles", "n_links", "component_id") == expected
    )


@pytest.mark.parametrize("width, threshold, group_sets", [(3, 0.9, 3), (5, 0.8, 12)])
def test_clusters_without_link_counts_match_brute_force(
    spark, width, threshold, group_sets
):
    texts = make_near_duplicate_texts()
    clusters_df = similarity_classes(
        make_corpus(spark, texts), width, threshold, group_sets, False
    )
    expected = brute_force.cluster_near_duplicates(
        dict(enumerate(texts)), width, threshold
    )
    assert collect_by_id(clusters_df, "component_id") == {
        doc_id: row[2] for doc_id, row in expected.items()
    }


@pytest.fixture
def opened(monkeypatch):
    """Record the number of candidate group pairs passed to each ``open_pairs`` call."""
    pair_counts = []

    def open_pairs_spy(texts, members, pairs, **kwargs):
        pair_counts.append(pairs.count())
        return open_pairs(texts, members, pairs, **kwargs)

    monkeypatch.setattr(jaccard_join, "open_pairs", open_pairs_spy)
    return pair_counts


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, opened):
    texts = [
        f"{generate_text(0, 170)} {generate_text(seed, 30 + seed % 20)}"
        for seed in range(1, 1001)
    ]
    clusters_df = similarity_classes(make_corpus(spark, texts), group_sets=20)
    assert set(collect_by_id(clusters_df, "n_links").values()) == {0}
    assert sum(opened) < 2 * 1000 / 20


@pytest.fixture
def full_table(monkeypatch):
    """Simulate a full common-token table; in a very large corpus most boilerplate will not fit."""
    monkeypatch.setattr(shingle_profiles, "_MAX_COMMON_TOKENS", 0)


def test_prefixes_exclude_boilerplate_when_common_token_table_is_full(
    spark, full_table
):
    # Long words sort first, so these passages would otherwise more than fill the prefixes.
    passages = [generate_text(seed, 120).replace("w", "lengthy") for seed in range(3)]
    texts = [
        f"{passages[seed % 3]} {generate_text(seed, 80)}" for seed in range(10, 610)
    ]
    docs = select_keyed_texts(make_corpus(spark, [*texts, generate_text(5, 50), None]))
    prefixes = collect_by_id(
        shingle_profiles.shingle_profiles(docs, 5, Fraction(4, 5)), "prefix"
    )
    assert len(prefixes) == 602
    assert (
        max(Counter(token for prefix in prefixes.values() for token in prefix).values())
        < 10
    )


@pytest.mark.parametrize("width, threshold, crowd", [(3, 0.9, 3), (5, 0.8, 30)])
def test_join_based_ranking_finds_all_links(
    spark, monkeypatch, full_table, width, threshold, crowd
):
    monkeypatch.setattr(shingle_profiles, "_CROWD", crowd)
    texts = dict(enumerate(make_near_duplicate_texts()))
    docs = make_corpus(spark, [*texts.items(), (40, texts[40])])
    clusters_df = similarity_classes(docs, width, threshold, group_sets=9)
    expected = brute_force.cluster_near_duplicates(texts, width, threshold)
    assert collect_by_id(
        clusters_df, "n_shingles", "n_links", "component_id", "n_rows"
    ) == {doc_id: (*row, 1 + (doc_id == 40)) for doc_id, row in expected.items()}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_prefix_filter_finds_links_with_minimal_prefix_overlap(spark, threshold):
    # Long words sort first, so each pair has the minimum prefix overlap possible for a match.
    texts = []
    for n_shared in range(1, 200):
        n_differing = int(n_shared / Fraction(str(threshold))) - n_shared
        for split in {0, n_differing // 3, n_differing // 2}:
            shared_words = [f"{n_shared}.{split}.{n}" for n in range(n_shared)]
            unique_words = [
                f"{n_shared}.{split}.{n}.longer" for n in range(n_differing)
            ]
            texts += [
                " ".join(shared_words + unique_words[:split]),
                " ".join(shared_words + unique_words[split:]),
            ]
    clusters_df = similarity_classes(make_corpus(spark, texts), 1, threshold)
    assert collect_by_id(clusters_df, "component_id") == {
        i: i - i % 2 for i in range(len(texts))
    }


def test_large_cluster_needs_linear_number_of_candidate_pairs(spark, opened):
    base = generate_text(0, 100)
    docs = make_corpus(
        spark, [f"{apply_random_edits(base, seed, 1)} {seed}" for seed in range(4000)]
    )
    clusters_df = similarity_classes(docs, group_sets=20, count_links=False)
    assert set(collect_by_id(clusters_df, "component_id").values()) == {0}
    assert sum(opened) < 5 * 4000 / 20


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(seed, n_words)
        for seed, n_words in [(0, 102), (0, 92), (1, 102), (1, 91)]
    ]
    clusters_df = similarity_classes(make_corpus(spark, texts), 3, 0.9)
    assert collect_by_id(clusters_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 50)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (9, text),
        (3, other_text),
        (1, ""),
        (2, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, other_text),
        (5, text),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(TOKEN_SETS_STRATEGY, TOKEN_SETS_STRATEGY)
def test_token_group_links_match_exact_jaccard_similarity(left, right):
    left_group, right_group = (
        TokenGroup.of([np.array(sorted(s)) for s in sets]) for sets in (left, right)
    )
    expected = [[3 * len(a & b) >= 2 * len(a | b) for b in right] for a in left]
    assert left_group.links(right_group, Fraction(2, 3)).tolist() == expected
