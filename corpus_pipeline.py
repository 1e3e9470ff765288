"""Pipeline that turns raw documents into training shards.

Toxic documents, near-duplicates and benchmark-contaminated documents are removed in that order.
The rest are sampled to match the target mixture weights and assigned to shards. Every stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables, and preserves all columns of ``docs``. See
:mod:`tillwatch.llm` for how edge-case rows are handled.

    spark-submit corpus_pipeline.py WAREHOUSE OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillwatch.llm import sharding
from tillwatch.llm.corpus import store
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.mixing import Mixture, with_tokens_and_topic
from tillwatch.llm.queries import NUM_SHARDS, table, toxicity_model
from tillwatch.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Null and empty texts score as non-toxic."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each cluster's first document. Texts with no words are singleton clusters."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sample_data_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. Null is its own category."""
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("row")
    )
    enriched_df = with_tokens_and_topic(packed_df)
    return Mixture.fit(enriched_df).sample(enriched_df).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its ``shard`` and ``slot``, replacing those if present."""
    return sharding.with_shards(
        docs, sharding.compute_placement(docs, shards=NUM_SHARDS)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", sample_data_mixture),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("warehouse", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder that receives the table 'shards'")
    arguments = parser.parse_args()
    sharding.write_shards(
        run(build_session("corpus"), arguments.warehouse), arguments.output
    )
