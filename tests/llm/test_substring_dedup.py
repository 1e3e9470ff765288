"""Tests that recompression finds the same duplicate substrings as a brute-force window search."""

import random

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
from tillwatch.llm.batches import mix_hash64
from tillwatch.llm.recompression import Symbols
from tillwatch.llm.substring_dedup import deduplicate_substrings

CONTEXT_STRATEGY = st.lists(st.integers(1, 6), max_size=15)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 6), min_size=8, max_size=60),
    CONTEXT_STRATEGY,
    CONTEXT_STRATEGY,
)
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    def get_anchor(sequence, start):
        symbols = Symbols.parse(mix_hash64(np.array(sequence, np.uint64)), len(window))
        (idx,) = symbols.anchors(np.array([start]), len(window))
        return idx >= 0 and (
            symbols.names[idx],
            symbols.lows[idx] - start,
            symbols.highs[idx] - start,
        )

    assert get_anchor(prefix + window + suffix, len(prefix)) == get_anchor(window, 0)


@pytest.mark.parametrize("window", [1, 9, 20, 50])
def test_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(0, 300)
    texts = EDGE_CASE_TEXTS + [
        apply_random_edits(passage, seed, seed % 9) for seed in range(25)
    ]
    texts += [generate_text(seed, 400, vocabulary=2) for seed in range(15)]
    for seed in range(60):
        start = rng.randrange(250)
        excerpt = passage.split()[start : start + window + seed % 3 - 1]
        texts.append(
            " ".join(
                [
                    generate_text(seed + 100, seed % 5),
                    *excerpt,
                    generate_text(seed + 200, seed % 4),
                ]
            )
        )
    rng.shuffle(texts)
    actual = collect_by_id(
        deduplicate_substrings(make_corpus(spark, texts), window),
        "text",
        "n_words",
        "n_removed",
    )
    for doc_id, expected_words in brute_force.remove_repeated_ngrams(
        dict(enumerate(texts)), window
    ).items():
        text, n_words, n_removed = actual[doc_id]
        assert (brute_force.split_words(text), n_words - n_removed) == (
            expected_words,
            len(expected_words),
        )


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    texts = ["a b c d", " é\ta b\nc d  f\n\ng b c d ", None, "A b c"]
    assert collect_by_id(
        deduplicate_substrings(make_corpus(spark, texts), 3), "text", "removed"
    ) == {
        0: ("a b c d", []),
        1: (" é\tf\n\ng ", [(1, 5), (7, 10)]),
        2: (None, []),
        3: ("A b c", []),
    }


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    text = generate_text(0, 30)
    actual = deduplicate_substrings(
        make_corpus(spark, [(1, text), (1, text), (2, text), (2, text)])
    ).collect()
    assert (
        sorted((row.key.doc_id, row.n_removed) for row in actual)
        == [(1, 0)] * 2 + [(2, 30)] * 2
    )
