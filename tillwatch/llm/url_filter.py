"""URL filtering that follows redirects and canonical links.

Rules match URLs by host and path. URLs connected by these links are aliases of one resource, so
blocks are propagated within each connected component to the aliases that match no rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    every,
    explode,
    inline,
    length,
    lit,
    posexplode,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillwatch.functions.columns import explode_rows
from tillwatch.llm.components import connected_components
from tillwatch.llm.corpus import broadcast_if_fits, store
from tillwatch.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
)

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few (verdict, host, path) rules. Read long lists from files."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A row of ``rules`` (``verdict``, lowercase ``host``, ``path``) matches URLs on its host or any
    subdomain by path prefix. The longest rule wins; ties prefer allow, then the longer host.
    Rules with a null field or an unknown verdict are ignored.

    A page that matches a rule gets that rule's verdict. An unmatched page is blocked if a rule
    blocks one of its aliases and no alias is explicitly allowed. Aliases come from the pages and
    from a crawler's ``redirects`` (``url``, ``target``), and need not have been crawled. A null or
    hostless URL has an empty host and path, has no aliases and is allowed. Duplicate rows are kept.

    The result has ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` and,
    for a propagated block, the ``alias_rule`` that caused it.
    """
    url_refs = store(_extract_url_references(pages, redirects), "url-mentions")
    components = connected_components(url_refs.select("address", "linked_from"))
    components = broadcast_if_fits(components.toDF("address", "alias_class"))
    classified = _match_rules(url_refs, rules).join(components, "address", "left")
    classified = classified.withColumn(
        "alias_class", coalesce("alias_class", "address")
    )

    by_class = classified.filter("rule is not null").groupBy("alias_class")
    class_verdicts = by_class.agg(
        every(col("verdict") == BLOCK).alias("blocked"),
        F.min("rule").alias("alias_rule"),
    )
    blocked_classes = broadcast_if_fits(
        store(class_verdicts.filter("blocked"), "blocked-aliases")
    )
    verdict = coalesce("verdict", when(col("blocked"), BLOCK), lit(ALLOW))
    return (
        classified.filter("is_page")
        .join(blocked_classes, "alias_class", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            rtrim("alias_class", lit("?")).alias("alias_class"),
            when(col("rule").isNull(), col("alias_rule")).alias("alias_rule"),
        )
    )


def _extract_url_references(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return one row per page and per link endpoint, so the HTML is scanned only once."""
    url = col("url").cast("string")
    urls = array_prepend(extract_alias_targets(url, col("html").cast("string")), url)
    refs = pages.select(
        "page_id", url.alias("origin"), posexplode(urls).alias("place", "named")
    )
    refs = refs.select(
        "page_id", "origin", "named", (col("place") == 0).alias("is_page")
    )
    if redirects is not None:
        endpoints = [
            {"origin": url, "named": end, "is_page": False}
            for end in (url, col("target"))
        ]
        refs = refs.unionByName(
            redirects.select(explode_rows(*endpoints)), allowMissingColumns=True
        )
    referenced_url = col("named")
    return refs.select(
        "page_id",
        "is_page",
        extract_host(referenced_url).alias("host"),
        extract_path(referenced_url).alias("path"),
        normalize_url(referenced_url).alias("address"),
        when(~col("is_page"), normalize_url(col("origin"))).alias("linked_from"),
    )


def _match_rules(url_refs: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``, with one lookup per distinct host."""
    rule_name = concat("host", "path")
    entry = struct(
        length(rule_name).alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        length("host").alias("host_length"),
        rule_name.alias("rule"),
        "path",
        "verdict",
    )
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    entries = valid_rules.select(col("host").alias("domain"), entry.alias("entry"))

    depths = sequence(lit(1), size(split("host", r"\.")))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    hosts = (
        url_refs.select("host")
        .distinct()
        .select("host", explode(domains).alias("domain"))
    )
    rules_by_host = hosts.join(entries, "domain").groupBy("host")
    rules_by_host = store(
        rules_by_host.agg(collect_set("entry").alias("fits")), "host-rules"
    )

    best_rule = array_max(
        F.filter("fits", lambda rule: col("path").startswith(rule["path"]))
    )
    joined = url_refs.join(broadcast_if_fits(rules_by_host), "host", "left")
    return joined.withColumn("best", best_rule).select(
        *url_refs.columns, "best.rule", "best.verdict"
    )
