"""URL normalization, relative link resolution and slug generation."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    translate,
    when,
)

from shelfline.functions.text import as_column, strip

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = f"(?:{_SCHEME_PATTERN})?+(?://[^/?#]*)?+"

# Maps each accented lower-case letter to its ASCII base letter.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x1F00))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
} | {"đ": "d"}


def strip_query(url: Column | str) -> Column:
    """Return the part of the URL before the first ``?``."""
    return substring_index(url, "?", 1)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Return the part of the URL before the first ``?`` or ``#``."""
    return substring_index(strip_query(url), "#", 1)


def normalize_page_url(url: Column | str) -> Column:
    """Normalize a scraped URL to a page key by stripping whitespace, the query and the fragment."""
    return strip_query_and_fragment(strip(url))


def resolve_url(base_url: Column | str, href: Column | str) -> Column:
    """Resolve a link against its page's URL, following RFC 3986 section 5.2.

    Dot segments are left in place; use :func:`remove_dot_segments` to resolve them.
    """
    href = as_column(href)
    base_dir = regexp_extract(base_url, f"^{_ORIGIN_PATTERN}(?:[^?#]*/)?", 0)
    prefix = (
        when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(href.startswith("//"), regexp_extract(base_url, f"^{_SCHEME_PATTERN}", 0))
        .when(href.startswith("/"), regexp_extract(base_url, f"^{_ORIGIN_PATTERN}", 0))
        .when(href.startswith("?"), strip_query_and_fragment(base_url))
        .when(href.startswith("#") | (href == ""), substring_index(base_url, "#", 1))
        .otherwise(
            regexp_replace(base_dir, rf"^((?:{_SCHEME_PATTERN})?//[^/]*)\z", "$1/")
        )
    )
    return concat(prefix, href)


def remove_dot_segments(url: Column | str) -> Column:
    """Resolve the ``.`` and ``..`` segments in the URL path."""
    url = as_column(url)
    origin, path, suffix = (
        regexp_extract(url, f"(?s)^({_ORIGIN_PATTERN})([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(url.contains("/."), concat(origin, resolved_path, suffix)).otherwise(
        url
    )


def slugify(text: Column | str) -> Column:
    """Convert text to a lower-case, hyphenated ASCII slug with accents removed; null if empty."""
    text = as_column(text)
    unaccented = translate(
        lower(text), "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    hyphenated = regexp_replace(
        regexp_replace(unaccented, r"\p{Mn}", ""), "[^a-z0-9]+", "-"
    )
    is_slug = text.rlike(r"^[a-z0-9]++(?:-[a-z0-9]++)*+\z")
    slug = when(is_slug, text).otherwise(btrim(hyphenated, lit("-")))
    return nullif(slug, lit(""))


def url_slug(url: Column | str) -> Column:
    """Slugify the last path segment of a URL, excluding its file extension."""
    path = rtrim(strip_query_and_fragment(url), lit("/"))
    return slugify(regexp_replace(substring_index(path, "/", -1), r"\.[^.]*+\z", ""))


def product_slug(url: Column | str, name: Column | str) -> Column:
    """Build a natural key from the URL slug, which is stable across renames, or else the name slug."""
    return coalesce(url_slug(url), slugify(name))
