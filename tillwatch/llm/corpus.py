"""Shared helpers for the corpus operators: document keys and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    transform,
)

from tillwatch.llm.batches import BATCH_BYTES, BATCH_SETTING
from tillwatch.runtime import broadcast_if_small, create_scratch_dir
from tillwatch.sources.tables import write_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, version: int>"
MAX_BROADCAST_BYTES = 2**26

_MATERIALISE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    BATCH_SETTING: BATCH_BYTES,
}


def document_key(docs: DataFrame) -> Column:
    """Build a key from a document's id and text hash. Keys are never null and sort by id."""
    doc_id = docs["doc_id"].cast("bigint").alias("doc_id")
    return struct(doc_id, F.hash(docs["text"].cast("string")).alias("version"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and ``text`` of every row."""
    return docs.select(
        document_key(docs).alias("key"), docs["text"].cast("string").alias("text")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space, where it survives executor loss, and read it back."""
    spark = df.sparkSession
    with _override_conf(spark, _MATERIALISE_CONF):
        return write_table(df, create_scratch_dir(spark, label), "rows")


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its estimated byte size fits the limit.

    Intended for rows with strings, where the row count is not a reliable measure of size.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def semi_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in the materialised DataFrame ``keys``."""
    return _join_by_key(docs, keys, "left_semi")


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the materialised DataFrame ``keys``."""
    return _join_by_key(docs, keys, "left_anti")


def _join_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = temp_column_name()
    join_keys = broadcast_if_small(keys.select(col("key").alias(key_col)))
    return docs.join(join_keys, document_key(docs) == col(key_col), how)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
