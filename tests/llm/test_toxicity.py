"""Tests for exact block-max index search and toxicity model accuracy on unseen texts."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm.block_max import BLOCK_ROWS, BlockMaxIndex
from tillwatch.llm.toxicity import ToxicityModel, ToxicitySettings

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["grumblewort", "snark", "FÖHNIG"]


def text_of(doc_id):
    """Generate a document's text. Every fifth one contains an insult with a random suffix."""
    insult = f" {INSULTS[doc_id % 3]}{random.Random(doc_id).randrange(10**6)}, "
    return (
        generate_text(doc_id, 40)
        + (insult if doc_id % 5 == 0 else " ")
        + generate_text(doc_id + 10**6, 40)
    )


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (1000 + seed, apply_random_edits(text_of(0), seed, 1)) for seed in range(40)
    ]
    texts = [(doc_id, text_of(doc_id)) for doc_id in range(400)] + near_duplicates
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 1000)) for doc_id, _ in texts]
    dirty_labels = [(None, 1), (1, None), (2, 7), (5, 0), (5, 1), (9999, 1)]
    return ToxicityModel.fit(
        make_corpus(spark, texts), make_df(spark, LABEL_SCHEMA, *labels, *dirty_labels)
    )


def test_index_returns_exact_neighbours_and_skips_blocks():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 3, (6000, 25)) * (rng.random((6000, 25)) < 0.08)
    matrix = matrix[matrix.any(axis=1)]
    matrix = matrix[np.argsort(matrix.argmax(axis=1))] / 1.0
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], 25)
    queries = matrix[::50]
    for query in queries:
        similarities = sum(matrix[:, term] * query[term] for term in range(25))
        expected = np.argsort(-similarities, kind="stable")[:10]
        rows, dot_products = index.nearest(query.nonzero()[0], query[query > 0], 10)
        assert (rows.tolist(), dot_products.tolist()) == (
            expected.tolist(),
            similarities[expected].tolist(),
        )
    assert index.opened_blocks < 0.6 * len(queries) * len(matrix) / BLOCK_ROWS


def test_unseen_texts_are_scored_with_evidence(spark, model):
    docs = make_corpus(spark, [(i, text_of(i)) for i in range(2000, 2200)])
    for doc_id, (score, evidence) in collect_by_id(
        model.score(docs), "score", "evidence"
    ).items():
        if doc_id % 5:
            assert score < 0.05 and not evidence
        else:
            assert score > 0.9
            assert [
                (neighbour.doc_id % 15, neighbour.toxic) for neighbour in evidence
            ] == [(doc_id % 15, 1)] * 3
    assert collect_sorted_rows(model.drop_toxic(docs)) == collect_sorted_rows(
        docs.filter("doc_id % 5 != 0")
    )


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words(spark, model):
    scores = collect_by_id(
        model.score(make_corpus(spark, [generate_text(0, 40), "", None])), "score"
    )
    assert set(scores.values()) == {model.base_score}


def test_fit_respects_max_examples(spark):
    docs = make_corpus(spark, [text_of(doc_id) for doc_id in range(100)])
    labels = make_df(
        spark, LABEL_SCHEMA, *[(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]
    )
    assert (
        len(ToxicityModel.fit(docs, labels, ToxicitySettings(max_examples=30)).labels)
        == 30
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_corpus(spark, [text_of(0), text_of(1), None])
    fitted_model = ToxicityModel.fit(docs, make_df(spark, LABEL_SCHEMA, *labels))
    assert collect_by_id(fitted_model.score(docs), "score") == dict.fromkeys(
        range(3), score
    )
