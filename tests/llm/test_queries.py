"""Tests that report queries over a full warehouse match the brute-force results."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import collect_by_id
from tests.support import roc_auc
from tillwatch.llm import queries


@pytest.fixture(scope="module")
def texts(medium):
    return collect_by_id(medium.table("documents"), "text")


def sha256(parts, separator):
    return hashlib.sha256(separator.join(parts).encode()).hexdigest()


def report(query, warehouse, *columns):
    return collect_by_id(query(warehouse.spark, warehouse.folder), *columns)


def test_quality_verdicts(medium, texts):
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = report(
        queries.quality_verdicts, medium, *metric_columns, "base_failed", "kept"
    )
    for doc_id, text in texts.items():
        expected = brute_force.quality_metrics(text)
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert actual[doc_id][:6] == (*expected, failed)
        assert not (failed and actual[doc_id][6])
    labels = collect_by_id(medium.table("labels"), "quality")
    matches_label = [
        actual[doc_id][6] == label
        for doc_id, label in labels.items()
        if not actual[doc_id][5]
    ]
    assert np.mean(matches_label) > 0.98


def test_shard_placement(medium, texts):
    actual = report(
        queries.shard_placement, medium, "size", "text_crc32", "shard", "slot"
    )
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {
        doc_id: (len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    }
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == expected
    mean_shard_size = sum(size for size, _ in expected.values()) / 8
    for shard in range(8):
        shard_rows = [row for row in actual.values() if row[2] == shard]
        assert sorted(row[3] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row[0] for row in shard_rows) == pytest.approx(
            mean_shard_size, rel=0.05
        )


def test_repeated_passages(medium, texts):
    actual = report(
        queries.repeated_passages, medium, "n_words", "n_removed", "kept_sha256"
    )
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert actual == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(remaining_words),
            sha256(remaining_words, " "),
        )
        for doc_id, remaining_words in brute_force.remove_repeated_ngrams(
            texts, 20
        ).items()
    }


def test_secret_findings(medium, texts):
    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    actual = report(queries.secret_findings, medium, *columns)
    for doc_id, text in texts.items():
        expected = brute_force.find_pattern_secrets(text, assign_group=0)
        kind_counts = Counter(kind for kind, *_ in expected)
        spans = [":".join(map(str, finding)) for finding in expected]
        counts = kind_counts["assign"], kind_counts["access"], kind_counts["hex"]
        assert actual[doc_id][:4] == (*counts, sha256(spans, ","))
        assert set(spans) <= set(actual[doc_id][4].split(","))


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    text = '\U0001f600 Token = "' + "ab12" * 6 + '" secret=short'
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = ["assign:2:35", "hex:11:35"]
    (actual,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert actual == (1, 1, 0, 1, sha256(spans, ","), ",".join(spans))


def test_similar_documents(medium, texts):
    actual = report(
        queries.similar_documents, medium, "n_shingles", "n_links", "component_id"
    )
    assert actual == brute_force.cluster_near_duplicates(texts, 3, 0.9)


def test_url_verdicts(medium):
    verdicts_df = queries.url_verdicts(medium.spark, medium.folder)
    actual = {row.page_id: row for row in verdicts_df.collect()}
    pages = medium.table("pages").select("page_id", "url").collect()
    assert len(actual) == len(pages)
    for page_id, url in pages:
        host, path, rule, verdict = brute_force.match_url_rule(url, queries.URL_RULES)
        fallback_verdict = "block" if actual[page_id].alias_rule else "allow"
        assert actual[page_id][1:5] == (host, path, rule, verdict or fallback_verdict)


def test_tokens_by_line(medium, texts):
    actual = report(
        queries.tokens_by_line, medium, "n_chars", "n_tokens", "sections.tokens"
    )
    for doc_id, text in texts.items():
        n_chars, n_tokens, tokens_per_line = actual[doc_id]
        assert (n_chars, len(tokens_per_line)) == (len(text), text.count("\n") + 1)
        assert sum(tokens_per_line) == n_tokens > 0


def test_toxicity_scores_are_accurate_on_held_out_documents(medium, texts):
    actual = report(queries.toxicity_scores, medium, "held_out", "score", "predicted")
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    labels_by_id = collect_by_id(medium.table("labels"), "toxic")
    held_out = [
        (toxic, *actual[doc_id][1:])
        for doc_id, toxic in labels_by_id.items()
        if actual[doc_id][0]
    ]
    labels, scores, predicted = map(np.array, zip(*held_out))
    assert roc_auc(labels, scores) > 0.8
    assert np.mean(labels == predicted) > 0.93


def test_benchmark_overlaps(medium, texts):
    columns = "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    expected = brute_force.overlaps(texts, medium.table("benchmark").collect(), 10)
    assert report(queries.benchmark_overlaps, medium, *columns) == {
        doc_id: (
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(item_ids, ","),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in expected.items()
    }


def test_mixture_draws(medium, texts):
    actual = report(
        queries.mixture_draws, medium, "lang", "n_tokens", "probability", "selected"
    )
    assert actual.keys() == texts.keys()
    languages, tokens, probabilities, selected = map(np.array, zip(*actual.values()))
    expected = tokens * probabilities
    assert expected.sum() == pytest.approx(tokens.sum() / 2, rel=1e-3)
    assert expected[languages == "en"].sum() == pytest.approx(
        expected.sum() / 2, rel=1e-2
    )
    assert tokens[selected].sum() == pytest.approx(expected.sum(), rel=0.15)
