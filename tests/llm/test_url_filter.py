"""Tests for URL rule matching and block propagation across aliases. All sites are fictional."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.support import make_df, collect_as_dict, collect_sorted_rows
from tillwatch.llm import corpus, urls
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import classify_pages, build_rule_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
RULES = [("block", "bad.test", "/"), ("allow", "good.test", "/")]


def make_canonical_html(target):
    return f'<html><head><LINK href="{target}" REL=canonical></head></html>'


def refresh(target):
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def collect_verdicts(spark, pages, rules=RULES, redirects=None):
    pages_df = make_df(
        spark, PAGE_SCHEMA, *[(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return (
        classify_pages(pages_df, build_rule_table(spark, rules), redirects)
        .orderBy("page_id")
        .collect()
    )


def test_longest_rule_selection_matches_brute_force(spark):
    page_urls = [
        *[
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://planet/",
        ],
        *[
            "HTTP://A.Example.NET/en/x?q#f",
            "http://example.net/EN/",
            "http://example.net:80/en/",
        ],
        *[
            "http://myexample.net/en/",
            "x://a.example.com/de/?u=x://b.org/fr/",
            "a://É.org/fr/\n",
        ],
        *["http://example.com?/de/", "http://example.com/de", "http://.net/#/en/"],
    ]
    actual = collect_verdicts(spark, [(url, None) for url in page_urls], URL_RULES)
    for url, row in zip(page_urls, actual, strict=True):
        host, path, rule, verdict = brute_force.match_url_rule(url, URL_RULES)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict in (row.verdict, None)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_blocks_propagate_through_alias_chains_unless_allowlisted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected_by_page = {
        ("http://a.test/1", refresh("//b.test/2/")): "block",
        (
            "https://b.test/2?utm_source=x#top",
            make_canonical_html("http://x.bad.test/uncrawled"),
        ): "block",
        ("http://www.a.test/1/index.html", ""): "block",
        ("http://a.test/deep/er", make_canonical_html("../1")): "block",
        ("http://short.test/x", None): "block",
        ("http://bad.test/claims", make_canonical_html("http://good.test/")): "block",
        ("http://good.test/", ""): "allow",
        ("http://mirror.test/", refresh("http://good.test/")): "allow",
        (
            "http://c.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} -->",
        ): "allow",
        ("http://d.test/", "<link rel=stylesheet href=http://bad.test/a.css>"): "allow",
        ("http://loop.test/1", refresh("2")): "allow",
        ("http://loop.test/2", refresh("1")): "allow",
        (None, make_canonical_html("http://bad.test/")): "allow",
    }
    redirects = [
        ("http://short.test/x", "http://hop.test/"),
        ("http://hop.test", "http://a.test/1"),
    ]
    actual = collect_verdicts(
        spark,
        expected_by_page,
        redirects=make_df(spark, "url string, target string", *redirects),
    )
    assert [row.verdict for row in actual] == list(expected_by_page.values())
    assert {(row.alias_class, row.alias_rule) for row in actual[:5]} == {
        ("a.test/1", "bad.test/")
    }


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "a.test", "/"),
        ("allow", "a.test", "/"),
        ("ban", "a.test", "/x"),
    ]
    rules += [("block", None, "/x"), ("block", "a.test", None)]
    pages = [("http://a.test/x", "")]
    assert [
        (row.rule, row.verdict) for row in collect_verdicts(spark, pages, rules)
    ] == [("a.test/", "allow")]
    assert [(row.rule, row.verdict) for row in collect_verdicts(spark, pages, [])] == [
        (None, "allow")
    ]


def test_handles_duplicates_nulls_and_empty_input(spark):
    rows = [(1, "http://bad.test/", None)] * 2 + [(None, None, None)]
    pages_df = make_df(spark, PAGE_SCHEMA, *rows).selectExpr(
        "*", "1 as host", "2 as rule", "3 as origin"
    )
    rules = build_rule_table(spark, RULES)
    expected = [(None, "", "allow"), (1, "bad.test", "block"), (1, "bad.test", "block")]
    assert (
        collect_sorted_rows(
            classify_pages(pages_df, rules), "page_id", "host", "verdict"
        )
        == expected
    )
    assert classify_pages(make_df(spark, PAGE_SCHEMA), rules).count() == 0


def test_relative_links_are_resolved(spark):
    expected = {
        "g": "http://a/b/c/g",
        "./g?y#s": "http://a/b/c/g?y#s",
        "/g/": "http://a/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d?y",
        "../../../g": "http://a/g",
        "https://h/": "https://h/",
    }
    links_df = make_df(spark, "link string", *[(link,) for link in expected])
    resolved_df = links_df.withColumn(
        "url", urls.resolve_url(lit("http://a/b/c/d?q"), col("link"))
    )
    assert collect_as_dict(resolved_df, "link", "url") == expected
