"""Report queries that run each corpus operator over the full tables in a warehouse directory.

Reports contain digests instead of texts and lists, so two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillwatch.llm import quality, sharding, toxicity, url_filter
from tillwatch.llm.corpus import document_key, store, text_or_empty, split_words
from tillwatch.llm.decontamination import find_overlaps
from tillwatch.llm.jaccard_join import similarity_classes
from tillwatch.llm.mixing import Mixture, with_tokens_and_topic
from tillwatch.llm.secret_scan import PATTERN_KINDS, find_secrets
from tillwatch.llm.substring_dedup import deduplicate_substrings
from tillwatch.llm.token_counts import count_tokens
from tillwatch.sources import files
from tillwatch.sources.tables import read_table

NUM_SHARDS = 8
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the warehouse directory."""
    return read_table(spark, files.join(sf_dir, f"{name}.parquet"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the warehouse's documents, excluding held-out labels."""
    train_labels = table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id")))
    return toxicity.ToxicityModel.fit(table(spark, sf_dir, "documents"), train_labels)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and results under the base and current policies."""
    ledger = store(
        quality.build_ledger(table(spark, sf_dir, "documents")), "quality-ledger"
    )
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(ledger, quality.BASE_POLICY)).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards balanced by byte size."""
    return sharding.compute_placement(
        table(spark, sf_dir, "documents"), shards=NUM_SHARDS
    ).select(
        "key.doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and text digest."""
    text_digest = sha2(concat_ws(" ", split_words(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    deduplicated = deduplicate_substrings(table(spark, sf_dir, "documents"))
    return deduplicated.select("key.doc_id", "n_words", "n_removed", text_digest)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return find_secrets(table(spark, sf_dir, "documents"), with_names=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard threshold 0.9 on 3-word shingles."""
    clusters = similarity_classes(
        table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("key.doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through an alias."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_pages(table(spark, sf_dir, "pages"), rules)


def tokens_by_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and per-line BPE token counts."""
    return count_tokens(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    scores = toxicity_model(spark, sf_dir).score(table(spark, sf_dir, "documents"))
    return scores.select(
        "key.doc_id",
        is_held_out(col("key.doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    overlaps = find_overlaps(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    return overlaps.select(
        "key.doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def mixture_draws(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a 50% token budget."""
    docs = with_tokens_and_topic(table(spark, sf_dir, "documents"))
    report_cols = "doc_id", "source", "lang", "topic", "n_tokens"
    doc_metadata = store(
        docs.select(document_key(docs).alias("key"), *report_cols), "topics"
    )
    draws = Mixture.fit(doc_metadata).draw(doc_metadata, identity="key")
    is_selected = (col("copies") > 0).alias("selected")
    return draws.select(*report_cols, col("rate").alias("probability"), is_selected)
