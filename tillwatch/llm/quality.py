"""Document quality rules, with results recorded in a bitmask ledger.

Texts are scanned once: every rule is evaluated, and its result is stored as one bit alongside the
metrics. Policies and ablations then read only that narrow ledger, so evaluating another policy
never rescans the corpus. All logic uses column expressions, and only the ablation counts are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillwatch.errors import InputError
from tillwatch.functions.columns import explode_rows, sum_columns
from tillwatch.llm.corpus import WORD_PATTERN, bind_once, text_or_empty, split_words

REPEAT_WINDOW = 5
MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate on the metrics, true for failing documents. Null counts as a pass."""

    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """Rejects documents failing any ``strict`` rule or more than ``tolerated`` ``lenient`` rules."""

    version: str
    strict: tuple[str, ...]
    lenient: tuple[str, ...] = ()
    tolerated: int = 0


RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 25 * n_words"),
    Rule("shouting", "100 * n_capitals > 60 * n_letters"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("word_length", "word_chars not between 2 * n_words and 15 * n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
)
BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    strict=(*BASE_POLICY.strict, "symbols", "shouting"),
    lenient=("repeated_lines", "word_length", "few_letters"),
    tolerated=1,
)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and quality metrics, which are all 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word, and
    ``n_dup_lines`` how many of those duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by 5-grams that occur more than once, including their first occurrences.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        "doc_id",
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    )
    word_chars = length(concat_ws("", "words"))
    metrics = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(_ngrams(col("words")), _count_repeated_ngram_words),
        "n_lines": size("lines"),
        "n_letters": word_chars - regexp_count("text", lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return tokenized.select(
        "doc_id", *[m.cast("bigint").alias(n) for n, m in metrics.items()]
    )


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the metrics and ``failure_bits`` of every row, including duplicates.

    Bit ``i`` is set if ``rules[i]`` fails. Rule names are stored in the column's metadata, so a
    ledger written to Parquet stays readable when the list of rules changes.
    """
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names) or not 0 < len(names) <= MAX_RULES:
        raise InputError(f"a ledger takes 1 to {MAX_RULES} rules with different names")
    bits = sum_columns(
        when(expr(r.fails_if), 1 << bit).otherwise(0) for bit, r in enumerate(rules)
    )
    metadata = {"rules": names, "conditions": [rule.fails_if for rule in rules]}
    return compute_metrics(docs).select(
        "*", bits.cast("bigint").alias("failure_bits", metadata=metadata)
    )


def passes_policy(
    ledger: DataFrame, policy: Policy, ignoring: Sequence[str] = ()
) -> Column:
    """Return whether a ``ledger`` row passes ``policy``, excluding the rules in ``ignoring``."""
    active_failures = col("failure_bits").bitwiseAND(~_rule_bitmask(ledger, ignoring))
    strict_failures = active_failures.bitwiseAND(_rule_bitmask(ledger, policy.strict))
    lenient_failures = active_failures.bitwiseAND(_rule_bitmask(ledger, policy.lenient))
    return (strict_failures == 0) & (bit_count(lenient_failures) <= policy.tolerated)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it to the ledger."""
    return ledger.withColumns(
        {"kept": passes_policy(ledger, policy), "policy": lit(policy.version)}
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (CURRENT_POLICY,)
) -> DataFrame:
    """Measure each rule's impact under each policy in one aggregation over the distinct bitmasks.

    For each ``policy`` and ``rule``, count the documents the policy keeps, the documents that fail
    the rule, and the documents and words recovered by disabling only that rule. All counts are 0
    for an empty ledger.
    """
    mask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    def build_stats(policy: Policy, rule: str) -> dict[str, Column | str]:
        fails_rule = col("failure_bits").bitwiseAND(_rule_bitmask(ledger, [rule])) != 0
        is_regained = passes_policy(ledger, policy, ignoring=[rule]) & ~passes_policy(
            ledger, policy
        )
        return {
            "policy": policy.version,
            "rule": rule,
            "kept_docs": sum_if("docs", passes_policy(ledger, policy)),
            "failed_docs": sum_if("docs", fails_rule),
            "regained_docs": sum_if("docs", is_regained),
            "regained_words": sum_if("words", is_regained),
        }

    return mask_counts.select(
        explode_rows(
            *[build_stats(p, r) for p in policies for r in p.strict + p.lenient]
        )
    )


def _rule_bitmask(ledger: DataFrame, rules: Sequence[str]) -> int:
    ledger_rules = ledger.schema["failure_bits"].metadata.get("rules", [])
    if missing := set(rules) - set(ledger_rules):
        raise InputError(f"the ledger has no bits for the rules {sorted(missing)}")
    return sum(1 << ledger_rules.index(rule) for rule in set(rules))


def _ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    offsets = range(REPEAT_WINDOW)
    return transform(
        start_words, lambda _, pos: concat_ws(" ", *[words[pos + i] for i in offsets])
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count words in repeated n-grams, sorting to find duplicates unless all n-grams are distinct."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda w, pos: struct(w.alias("words"), pos.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    starts = bind_once(sort_array(entries), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(bind_once(starts, count_covered_words))
