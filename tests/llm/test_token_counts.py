"""Tests for token attribution, checked against offsets from an independent tokenizer library."""

import os

import pytest
from pyspark.sql.functions import col, lit, struct, transform
from tokenizers import Tokenizer, processors

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text
from tests.support import make_df
from tillwatch.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_token_section_cross_join(spark, offsets, rule):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30),
        "日本語のテキスト \U0001f9ea\U0001f9ea",
    ]
    texts += ["a <|endoftext|> b", "=" * 40]
    lengths = lit([3, 0, 1, 1, None, -4, 7, 2, 10**6])
    sections = transform(
        lengths, lambda n: struct(lit("s").alias("name"), n.alias("chars"))
    )
    counts_df = count_tokens(make_corpus(spark, texts), sections, rule)

    def attribution_weight(token_start, token_end, start, end):
        overlap_ratio = max(0, min(token_end, end) - max(token_start, start)) / (
            token_end - token_start
        )
        return {
            "first": start <= token_start < end,
            "last": start < token_end <= end,
        }.get(rule, overlap_ratio)

    for doc_id, actual in collect_by_id(
        counts_df, "n_tokens", "n_crossing", "sections"
    ).items():
        spans, boundaries = offsets(texts[doc_id]), {
            section.end for section in actual[2]
        }
        assert actual[:2] == (
            len(spans),
            sum(any(a < boundary < b for boundary in boundaries) for a, b in spans),
        )
        assert sum(section.tokens for section in actual[2]) == pytest.approx(len(spans))
        for _, start, end, tokens in actual[2]:
            assert tokens == pytest.approx(
                sum(attribution_weight(*span, start, end) for span in spans)
            )


def test_concatenated_fields_are_tokenized_together_and_counted_per_field(spark):
    schema = "doc_id int, title string, body string"
    df = make_df(spark, schema, (1, "Hel", "lo you"), (2, None, "a"))
    docs = df.withColumns(concat_fields("", title=col("title"), body=col("body")))
    assert collect_by_id(
        count_tokens(docs, col("sections"), "proportional"), "sections"
    ) == {
        1: [("title", 0, 3, 0.6), ("body", 3, 9, 1.4)],
        2: [("title", 0, 0, 0.0), ("body", 0, 1, 1.0)],
    }


def test_handles_long_whitespace_run_and_null_sections(spark):
    null_sections = lit(None).cast("array<struct<name: string, chars: int>>")
    counts_df = count_tokens(make_corpus(spark, [" " * 1_200_000 + "a"]), null_sections)
    assert collect_by_id(counts_df, "n_tokens", "sections") == {0: (1_200_000, [])}
