"""Tests for raking (iterative proportional fitting) and sampling at the fitted rates."""

from itertools import product

import numpy as np
import pytest

from tests.llm.support import collect_by_id, make_corpus
from tests.support import make_df, collect_as_dict, collect_sorted_rows
from tillwatch.errors import InputError
from tillwatch.llm import mixing
from tillwatch.llm.mixing import Marginal, Mixture, with_tokens_and_topic

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, lang string, topic string, n_tokens bigint"


def make_docs_by_source(spark, **doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        *[(i, "", s, "en", "any", 10) for i, s in enumerate(sources)]
    )


@pytest.mark.parametrize("cells_in_one_task", [100, 0])
def test_rates_match_dense_proportional_fitting(spark, monkeypatch, cells_in_one_task):
    monkeypatch.setattr(mixing, "_CELLS_IN_ONE_TASK", cells_in_one_task)
    tokens = np.random.default_rng(0).integers(50, 900, (3, 2, 2))
    cells = list(product(["a", "b", None], ["en", "de"], ["law", "art"]))
    rows = [
        (i, "", *cell, int(n)) for i, (cell, n) in enumerate(zip(cells, tokens.flat))
    ]
    marginals = [
        Marginal("source", exponent=0),
        Marginal("lang", {"en": 0.7}),
        Marginal("topic"),
    ]
    mixture = Mixture.fit(
        make_df(spark, DOCUMENT_SCHEMA, *rows), marginals, 0.2, tolerance=1e-5
    )

    weights = tokens / 1.0
    targets = [
        np.full(3, 1 / 3),
        np.array([0.7, 0.3]),
        tokens.sum(axis=(0, 1)) / tokens.sum(),
    ]
    for _, axis in product(range(100), range(3)):
        sums = weights.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        weights *= 0.2 * tokens.sum() * targets[axis].reshape(sums.shape) / sums
    rates = {tuple(row.cell): row.rate for row in mixture.cells.collect()}
    assert [rates[cell] for cell in cells] == pytest.approx(
        (weights / tokens).ravel(), abs=1e-5
    )


def test_report_shows_infeasible_target_capped_at_available_tokens(spark):
    mixture = Mixture.fit(
        make_docs_by_source(spark, big=90, tiny=10), [Marginal("source", exponent=0)]
    )
    report_df = mixture.report()
    assert collect_as_dict(report_df, "value", "target_tokens") == pytest.approx(
        {"big": 250, "tiny": 250}
    )
    assert collect_as_dict(report_df, "value", "expected_tokens") == pytest.approx(
        {"big": 250, "tiny": 100}
    )


def test_sampling_follows_rates_and_is_independent_of_partitioning(spark):
    docs = make_docs_by_source(spark, big=3600, tiny=400, unwanted=50)
    marginal = Marginal("source", {"big": 0.4, "tiny": 0.4, "absent": 0.2})
    mixture = Mixture.fit(docs, [marginal], 2000 / 4050, max_rate=3)
    sample_df = mixture.sample(docs)
    counts = collect_as_dict(sample_df.groupBy("source").count(), "source", "count")
    assert counts == pytest.approx({"big": 1000, "tiny": 1000}, rel=0.08)
    assert collect_sorted_rows(
        mixture.sample(docs.repartition(7))
    ) == collect_sorted_rows(sample_df)
    assert collect_sorted_rows(mixture.sample(docs, seed=1)) != collect_sorted_rows(
        sample_df
    )
    assert mixture.sample(make_docs_by_source(spark, unseen=20)).count() == 0


def test_assigns_first_topic_with_most_keyword_matches(spark):
    texts = ["Copyright, LICENSE and price", "price of a study", "nothing here", None]
    assert collect_by_id(
        with_tokens_and_topic(make_corpus(spark, texts)), "n_tokens", "topic"
    ) == {
        0: (4, "legal"),
        1: (4, "commerce"),
        2: (2, "general"),
        3: (0, "general"),
    }


def test_rejects_shares_summing_above_one():
    with pytest.raises(InputError):
        Marginal("lang", {"en": 0.8, "de": 0.3})
