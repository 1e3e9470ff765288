"""Tests for quality metrics, the ledger's failure bitmask, policies and ablations."""

import pytest

from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text
from tests.support import get_physical_plan, collect_sorted_rows
from tillwatch.errors import InputError
from tillwatch.llm import quality
from tillwatch.sources.tables import write_table

CLEAN_TEXT = generate_text(0, 60)
# The clean text, followed by one synthetic example of each kind of low-quality text.
TEXTS = [CLEAN_TEXT, "too few words", "again " * 30, CLEAN_TEXT.replace(" ", " | ")]
TEXTS += [CLEAN_TEXT.upper(), "AH " * 30]


def test_metrics_match_brute_force(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, seed, vocabulary=3) for seed in range(60)]
        + TEXTS
    )
    metrics_df = quality.compute_metrics(make_corpus(spark, texts))
    expected = dict(enumerate(map(brute_force.quality_metrics, texts)))
    assert collect_by_id(metrics_df, *metrics_df.columns[1:6]) == expected


def test_policies_resolve_rules_by_name_in_stored_ledger(spark, tmp_path):
    reordered_df = quality.build_ledger(make_corpus(spark, TEXTS), quality.RULES[::-1])
    write_table(reordered_df, tmp_path, "ledger")
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))

    def collect_passing_rows(policy):
        return collect_sorted_rows(
            quality.apply_policy(ledger_df, policy).filter("kept"), "doc_id", "policy"
        )

    assert collect_passing_rows(quality.BASE_POLICY) == [
        (0, "v1"),
        (3, "v1"),
        (4, "v1"),
    ]
    assert collect_passing_rows(quality.CURRENT_POLICY) == [(0, "v2")]
    lenient_policy = quality.Policy(
        "trial", (), ("repeated_phrases", "shouting"), tolerated=1
    )
    assert [doc_id for doc_id, _ in collect_passing_rows(lenient_policy)] == [
        0,
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(InputError, match="unheard_of"):
        quality.passes_policy(ledger_df, quality.Policy("v3", ("unheard_of",)))


def test_ablation_recovers_only_documents_failing_no_other_rule(spark):
    ablations_df = quality.compute_ablations(
        quality.build_ledger(make_corpus(spark, TEXTS))
    )
    stats_by_rule = {row.rule: tuple(row[2:]) for row in ablations_df.collect()}
    assert stats_by_rule["too_short"] == (1, 1, 1, 3)
    assert stats_by_rule["repeated_phrases"] == (1, 2, 1, 30)
    assert stats_by_rule["shouting"] == (1, 2, 1, 60)
    assert stats_by_rule["few_letters"] == (1, 0, 0, 0)


def test_ablation_counts_are_zero_for_empty_ledger(spark):
    ablations_df = quality.compute_ablations(
        quality.build_ledger(make_corpus(spark, [])), [quality.BASE_POLICY]
    )
    assert collect_sorted_rows(ablations_df) == [
        ("v1", rule, 0, 0, 0, 0) for rule in ("repeated_phrases", "too_short")
    ]


def test_failure_bitmask_supports_63_rules(spark):
    rules = [quality.Rule(f"rule_{bit}", "true") for bit in range(63)]
    assert (
        quality.build_ledger(make_corpus(spark, ["a"]), rules).first().failure_bits
        == 2**63 - 1
    )


def test_build_ledger_tokenizes_once_without_shuffle(small):
    plan = get_physical_plan(quality.build_ledger(small.table("documents")))
    assert "Exchange" not in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
