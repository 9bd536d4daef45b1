"""Column expressions for parsing URLs and extracting a page's alias URLs from its HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*&?"

_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?"""
    r"""\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s<>]+)"""
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 2))


def path(url: Column) -> Column:
    """Return the path between the host and the next ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 3)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that variants that usually redirect to each other are equal; null if it has no host.

    Strips the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = regexp_replace(extract_host(url), r"^www\.|:(?:80|443)$", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 4), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]$",
        "",
    )
    return when(
        _extract_url_part(url, 2) != "",
        concat(host, regexp_replace(path(url), "/$", ""), query),
    )


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base_url`` to an absolute URL."""
    scheme = concat(_extract_url_part(base_url, 1), lit(":"))
    origin = concat(scheme, lit("//"), _extract_url_part(base_url, 2))
    dot_prefix = regexp_extract(reference, r"^(?:\.\.?/)*+", 0)
    segments = split(path(base_url), "/")
    depth = greatest(
        size(segments) - 1 - regexp_count(dot_prefix, lit(r"\.\./")), lit(1)
    )
    directory = array_join(F.slice(segments, 1, depth), "/")
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, path(base_url), reference))
        .when(reference.startswith("#") | (reference == ""), base_url)
        .otherwise(
            concat(
                origin, directory, lit("/"), substr(reference, length(dot_prefix) + 1)
            )
        )
    )


def extract_alias_urls(html: Column) -> Column:
    """Extract the targets of the first canonical link and first meta refresh tag, ignoring comments and scripts."""
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = [
        regexp_extract(markup, pattern, 1)
        for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
    ]
    return array_remove(
        array(*(replace(url, lit("&amp;"), lit("&")) for url in targets)), ""
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))
