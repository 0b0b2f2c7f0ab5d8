"""Parse and resolve URLs and extract them from HTML, using only native column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchbook.llm.columns import let

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_SCHEME_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*):"
_HTTP_URL_PATTERN = r"^(?i:https?)://[^/?#]"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w*|fbclid|gclid|msclkid)(?:=|$)"
# Comments and scripts are matched only to skip the tags inside them.
_HTML_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_REFRESH_TARGET_PATTERN = (
    r"""(?is)^\s*+[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?+(?:"([^"]*)|'([^']*)|(.*))"""
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the URL path, which runs from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized form of an HTTP or HTTPS URL, or null for any other input.

    URLs normalize to the same value if they differ only in scheme, user info, default port, trailing dot on the host,
    dot segments, tracking parameters or fragment.
    """
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), r"\.?(?::80|:443|:)?\z", ""
    )
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    resource = F.concat(F.lit("http://"), host, _remove_dot_segments(extract_path(url)))
    return F.when(
        url.rlike(_HTTP_URL_PATTERN),
        F.concat_ws("?", resource, _null_if_empty(F.array_join(query_params, "&"))),
    )


def resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve a reference against ``base_url`` to an absolute URL, as in RFC 3986."""
    scheme = F.regexp_extract(base_url, _SCHEME_PATTERN, 0)
    origin = F.concat(scheme, F.lit("//"), _extract_url_part(base_url, 1))
    path = extract_path(base_url)
    directory = F.coalesce(
        _null_if_empty(F.regexp_extract(path, r"(?s)^.*/", 0)), F.lit("/")
    )
    prefix = (
        F.when(reference.rlike(_SCHEME_PATTERN), "")
        .when(reference.startswith("//"), scheme)
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, path))
        .when(
            (reference == "") | reference.startswith("#"),
            F.substring_index(base_url, "#", 1),
        )
        .otherwise(F.concat(origin, directory))
    )
    return F.concat(prefix, reference)


def extract_alias_urls(html: Column, url: Column) -> Column:
    """Return the absolute URLs of a page's first canonical link and first meta refresh redirect."""

    def parse_aliases(tags: Column) -> Column:
        def find_first_tag(name: str, attribute: str, pattern: str) -> Column:
            matches = F.filter(
                tags,
                lambda tag: tag.ilike(f"{name}%")
                & _extract_attribute(tag, attribute).rlike(pattern),
            )
            return F.get(matches, 0)

        canonical = let(
            find_first_tag("link", "rel", r"(?i)(?:^|\s)canonical(?:\s|$)"),
            lambda tag: _extract_attribute(tag, "href"),
        )
        content = let(
            find_first_tag("meta", "http-equiv", "(?i)^refresh$"),
            lambda tag: _extract_attribute(tag, "content"),
        )
        redirect = let(
            content, lambda text: _extract_matched_group(text, _REFRESH_TARGET_PATTERN)
        )
        references = F.filter(
            F.array(canonical, redirect), lambda reference: reference != ""
        )
        base_href = let(
            find_first_tag("base", "href", "."),
            lambda tag: _extract_attribute(tag, "href"),
        )
        base_url = let(base_href, lambda href: F.coalesce(resolve_url(href, url), url))
        return F.transform(
            references,
            lambda reference: let(base_url, lambda base: resolve_url(reference, base)),
        )

    return let(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_HTML_TAG_PATTERN), 1),
        parse_aliases,
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_matched_group(
        tag, rf"""(?i)\s{name}\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*))"""
    )
    return F.replace(value, F.lit("&amp;"), F.lit("&"))


def _extract_matched_group(text: Column, pattern: str) -> Column:
    """Return whichever of the pattern's three capture groups matched, with surrounding whitespace trimmed."""
    return F.btrim(
        F.concat(*(F.regexp_extract(text, pattern, group) for group in (1, 2, 3))),
        F.lit(" \t\r\n"),
    )


def _null_if_empty(text: Column) -> Column:
    return let(text, lambda value: F.when(value != "", value))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    return (
        F.when(path == "", "/")
        .when(path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment))
        .otherwise(path)
    )
