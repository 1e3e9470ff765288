"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    transform,
    translate,
    when,
)

from tillwatch.llm.corpus import bind_once

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only track visitors.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)="
# Host prefixes and file names that sites redirect by convention.
_MIRROR_SUBDOMAIN_PATTERN = r"(?i)^([^:/]*://)(?:www|m|amp)\.(?=[^/?#.]+\.)"
_INDEX_FILE_PATTERN = r"^([^?#]*/)index\.(?:html?|php)(?=[?#]|\z)"
# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link.*\srel\s*=\s*["']?canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?([^"'\s]*)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, trailing slashes, tracking parameters and fragment.

    The remaining query parameters are sorted. The result is null if the URL has no host.
    """
    host = extract_host(url)
    params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized = concat(
        regexp_replace(host, r":(80|443)\z", ""),
        rtrim(extract_path(url), lit("/")),
        lit("?"),
        array_join(sort_array(params), "&"),
    )
    return when(host != "", normalized)


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Return a page's alias URLs from canonical links, meta refresh tags and naming conventions."""

    def extract_link(tag: Column) -> Column:
        canonical = when(
            tag.rlike(_CANONICAL_LINK_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
        )
        return canonical.when(
            tag.rlike(_META_REFRESH_PATTERN),
            regexp_extract(tag, _REFRESH_URL_PATTERN, 1),
        )

    tags = regexp_extract_all(coalesce(html, lit("")), lit(_TAG_PATTERN), 1)
    links = F.filter(transform(tags, extract_link), lambda link: link != "")
    targets = transform(
        links, lambda link: resolve_url(url, regexp_replace(link, "&amp;", "&"))
    )
    stripped_url = regexp_replace(
        regexp_replace(url, _MIRROR_SUBDOMAIN_PATTERN, "$1"), _INDEX_FILE_PATTERN, "$1"
    )
    return F.filter(
        array_distinct(array_append(targets, stripped_url)),
        lambda target: target != url,
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    scheme = regexp_extract(base_url, r"^([^:/?#]*:)//", 1)
    origin = concat(scheme, lit("//"), _part(base_url, 1))
    base_dir = concat(
        regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1), lit("/")
    )
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, link_path))
    )
    query_and_fragment = regexp_extract(link, r"(?s)[?#].*", 0)
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            concat(origin, bind_once(path, _remove_dot_segments), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
        return parent.when(segment == ".", acc).otherwise(
            concat(acc, lit("/"), segment)
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
