"""Exact Jaccard similarity self-join of documents on word shingles, using a token-group matrix.

1. Documents with identical shingle sets are deduplicated into one set.
2. Sets are bucketed by MinHash (the ``family`` column). Buckets are split into bounded-size groups.
3. Two similar sets share several of their rarest tokens (their prefixes), so an index of prefix
   tokens by group yields every candidate pair of groups that could contain a match.
4. Only candidate groups are built, each with the full union of its tokens. A set's overlap with the
   union bounds its overlap with every member, and only groups that pass this filter are verified.
5. Verifying a pair emits a match count and a local root per set, never the individual matches.
   Connected components then merges the roots.

Token rarity and bucketing affect only performance; they can never cause a missed match.

Counting the matches among many near-duplicates requires comparing all pairs of their groups.
Clustering alone does not: each group of an oversized bucket is first compared with itself and one
other group, and groups that this merges into a cluster are never compared with each other again.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillwatch.errors import InputError
from tillwatch.llm.components import connected_components
from tillwatch.llm.corpus import (
    document_key,
    temp_column_name,
    select_keyed_texts,
    semi_join_by_key,
    store,
    anti_join_by_key,
)
from tillwatch.llm.group_pairs import open_pairs
from tillwatch.llm.shingle_profiles import min_prefix_overlap, shingle_profiles
from tillwatch.llm.token_groups import meets_threshold
from tillwatch.runtime import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_SETS_PER_GROUP = 256

_TOKENS_PER_GROUP = 2**19


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = MAX_SETS_PER_GROUP,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose Jaccard similarity meets ``threshold``; return one row per document.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms
    a single shingle; a null text or one without words has no shingles and matches nothing.

    The columns are ``key``, ``n_shingles``, ``n_links`` (number of directly matching documents),
    ``component_id`` (smallest reachable ``doc_id``, including its own), ``is_first`` (whether it
    has the smallest key in its cluster) and ``n_rows`` (its number of input rows). If
    ``count_links`` is false, ``n_links`` is omitted and the cost of a cluster of mutual
    near-duplicates is linear in its size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or not 1 <= group_sets <= 4096:
        raise InputError(
            "a join needs a threshold in (0, 1], words per shingle and 1 to 4096 sets"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(docs)
    verify_pairs = partial(
        open_pairs, texts, width=shingle_words, threshold=min_jaccard
    )
    profiles = shingle_profiles(texts, shingle_words, min_jaccard)
    documents = store(
        profiles.groupBy("key", "digest", "size", "family").count(), "documents"
    )
    by_set = documents.filter("size > 0").groupBy("digest", "size", "family")
    sets = by_set.agg(
        F.min("key").alias("key"),
        F.min("key.doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    sets = store(sets, "shingle-sets")

    profiles = profiles.filter("size > 0")
    bucket_splits = _find_oversized_buckets(sets, group_sets)
    members = _assign_groups(sets, bucket_splits)
    grouped_profiles = _assign_groups(profiles, bucket_splits)
    if count_links or bucket_splits.isEmpty():
        pairs = _candidate_pairs(_build_prefix_index(grouped_profiles), min_jaccard)
        edges = verify_pairs(members, pairs.union(_intra_group_pairs(members)))
    else:
        seed_edges = verify_pairs(
            members, _spanning_pairs(grouped_profiles, bucket_splits, min_jaccard)
        )
        clusters = _find_large_clusters(seed_edges, group_sets)
        edges = verify_pairs(
            *_regroup_by_cluster(sets, profiles, clusters, min_jaccard, group_sets)
        )
        edges = edges.union(clusters.withColumn("links", lit(1)))
    assignments = _assign_clusters(documents, sets, edges)
    return assignments if count_links else assignments.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one unchanged row for the first document of each :func:`similarity_classes` cluster."""
    assignments = similarity_classes(docs, shingle_words, threshold, count_links=False)
    duplicates = store(
        assignments.filter("not is_first or n_rows > 1"), "near-duplicates"
    )
    unique_docs = anti_join_by_key(docs, duplicates)
    repeated_keys = duplicates.filter("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = temp_column_name()
    deduplicated = (
        semi_join_by_key(docs, repeated_keys)
        .withColumn(key_col, document_key(docs))
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))


def _find_oversized_buckets(sets: DataFrame, group_sets: int) -> DataFrame:
    """Return the buckets too large for one group, with the number of splits in ``pieces``."""
    n_splits = ceil(
        greatest(count("*") / group_sets, F.sum("size") / _TOKENS_PER_GROUP)
    )
    oversized = (
        sets.groupBy("family").agg(n_splits.alias("pieces")).filter("pieces > 1")
    )
    return broadcast_if_small(store(oversized, "large-families"))


def _group_id(salt: Column) -> Column:
    return xxhash64("family", salt)


def _assign_groups(sets: DataFrame, bucket_splits: DataFrame) -> DataFrame:
    salt = pmod(xxhash64("digest"), col("pieces"))
    return sets.join(bucket_splits, "family", "left").withColumn(
        "group", _group_id(salt)
    )


def _build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Return a row per ``group`` and prefix ``token``, with its ``low`` and ``high`` set sizes."""
    group_prefixes = profiles.groupBy("group").agg(
        array_distinct(flatten(collect_set("prefix"))).alias("tokens"),
        F.min("size").alias("low"),
        F.max("size").alias("high"),
    )
    return group_prefixes.select(
        explode("tokens").alias("token"), "group", "low", "high"
    )


def _candidate_pairs(prefix_index: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the group pairs (``one``, ``other``) that share enough prefix tokens to match."""
    joined = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b"), "token")
        .filter("a.group < b.group")
    )
    a, b = ((col(f"{side}.low"), col(f"{side}.high")) for side in "ab")
    joined = joined.filter(
        meets_threshold(a[1], b[0], min_jaccard)
        & meets_threshold(b[1], a[0], min_jaccard)
    )
    overlaps = joined.groupBy(
        "a.group", "b.group", min_prefix_overlap(a, b, min_jaccard)
    ).count()
    overlaps = overlaps.toDF("one", "other", "needed", "count")
    return overlaps.filter("count >= needed").select("one", "other")


def _intra_group_pairs(members: DataFrame) -> DataFrame:
    """Return a self-pair for every group with more than one set."""
    return members.groupBy("group").count().filter("count > 1").select("group", "group")


def _spanning_pairs(
    profiles: DataFrame, bucket_splits: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return a sparse set of group pairs that connects oversized buckets.

    It has a spanning tree within each bucket, plus candidate pairs among the buckets' first groups.
    """
    salt = col("piece")
    first_salt = lit(0).cast("bigint")
    salted = bucket_splits.withColumn(
        "piece", explode(sequence(first_salt, col("pieces") - 1))
    )
    self_and_parent = array_distinct(
        array(_group_id(salt), _group_id(shiftright(salt, 4)))
    )
    tree_pairs = salted.select(
        _group_id(salt).alias("one"), explode(self_and_parent).alias("other")
    )
    root_profiles = profiles.filter(col("group") == _group_id(first_salt))
    return tree_pairs.union(
        _candidate_pairs(_build_prefix_index(root_profiles), min_jaccard)
    )


def _find_large_clusters(edges: DataFrame, group_sets: int) -> DataFrame:
    """Return ``digest`` and ``root`` for the sets in components larger than ``group_sets``."""
    components = connected_components(edges.select("digest", "root")).toDF(
        "digest", "root"
    )
    large_clusters = (
        components.groupBy("root").count().filter(col("count") >= group_sets)
    )
    large_clusters = broadcast_if_small(store(large_clusters, "large-clusters"))
    clustered = components.join(large_clusters, "root").select("digest", "root")
    return store(clustered.union(large_clusters.select("root", "root")), "clusters")


def _regroup_by_cluster(
    sets: DataFrame,
    profiles: DataFrame,
    clusters: DataFrame,
    min_jaccard: Fraction,
    group_sets: int,
) -> tuple[DataFrame, DataFrame]:
    """Give each cluster its own groups; return the sets and the candidate pairs not within one.

    Each cluster is a single group in the prefix index, so its common tokens don't become hot keys.
    """
    cluster_ids = broadcast_if_small(
        clusters.select("digest", xxhash64("root").alias("cluster"))
    )
    sets = sets.join(cluster_ids, "digest", "left").withColumn(
        "family", coalesce("cluster", "family")
    )
    sets = store(sets, "clustered-sets")
    bucket_splits = _find_oversized_buckets(sets, group_sets)
    members = _assign_groups(sets, bucket_splits)
    clustered = members.filter("cluster is not null")

    sizes = clustered.groupBy("cluster").agg(
        F.min("size").alias("low"), F.max("size").alias("high")
    )
    sizes = broadcast_if_small(store(sizes, "cluster-sizes"))
    tokens = profiles.join(cluster_ids, "digest").select(
        explode("prefix").alias("token"), "cluster"
    )
    cluster_index = (
        tokens.distinct().join(sizes, "cluster").withColumnRenamed("cluster", "group")
    )
    unclustered_index = _build_prefix_index(
        _assign_groups(profiles.join(cluster_ids, "digest", "left_anti"), bucket_splits)
    )

    pairs = _candidate_pairs(unclustered_index.unionByName(cluster_index), min_jaccard)
    groups = store(clustered.select("cluster", "group").distinct(), "cluster-groups")
    for side in pairs.columns:
        expanded = pairs.join(groups.toDF(side, "group"), side, "left")
        pairs = expanded.withColumn(side, coalesce("group", side)).select(
            "one", "other"
        )
    return members, pairs.union(_intra_group_pairs(members.filter("cluster is null")))


def _assign_clusters(
    documents: DataFrame, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    components = connected_components(edges.select("digest", "root").distinct())
    matched_sets = (
        sets.join(
            edges.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
        )
        .filter("copies > 1 or links > 0")
        .join(components.toDF("digest", "component"), "digest", "left")
        .withColumn("component", coalesce("component", "digest"))
    )
    matched_sets = store(matched_sets, "linked-sets")
    representatives = matched_sets.groupBy("component").agg(
        F.min("key").alias("first"), F.min("doc_id").alias("component_id")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    by_set = matched_sets.join(store(representatives, "class-firsts"), "component")
    by_set = by_set.select("digest", "first", "component_id", n_links.alias("n_links"))
    return documents.join(by_set, "digest", "left").select(
        "key",
        col("size").alias("n_shingles"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "key.doc_id").alias("component_id"),
        (coalesce("first", "key") == col("key")).alias("is_first"),
        col("count").alias("n_rows"),
    )
