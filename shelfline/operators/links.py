"""Extract the product URLs to crawl from stored list pages."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_like,
    struct,
    when,
)

from shelfline.functions.text import to_case_insensitive_pattern
from shelfline.functions.urls import resolve_url, remove_dot_segments, strip_query
from shelfline.operators.pages import LIST_LAYOUT_PATH, parse_hrefs
from shelfline.operators.site_rules import join_site_rules

# For sites without a link pattern, a link must contain a product keyword and no excluded keyword.
EXCLUDED_KEYWORDS = ("bo-loc", "mobile/", "sforum", "tin-tuc")
PRODUCT_KEYWORDS = (
    "dien-thoai",
    "iphone",
    "samsung",
    "xiaomi",
    "oppo",
    "tecno",
    "honor",
    "nubia",
    "sony",
    "nokia",
    "vivo",
    "realme",
    "oneplus",
)

# Product link selectors for the built-in layouts, in priority order, and the keywords that exclude
# a link in the list layout.
FIXED_LINK_SELECTORS = (
    "#blockFilterSort > div.filter-sort__list-product .product-info > a",
    "ul.listproduct a[href*='/dtdd/']",
    "//a[contains(@href, '/dien-thoai-')]",
)
LIST_LAYOUT_EXCLUDED_KEYWORDS = ("loc-", "dtdd#", "tin-tuc")


def page_links(pages: DataFrame) -> DataFrame:
    """Return one row per absolute ``link``, in page order. Requires a ``link_selectors`` column."""
    hrefs = parse_hrefs(pages, ["page_id", "site_name", "url", "fetched_at"])
    return (
        hrefs.selectExpr("*", "posexplode(hrefs) AS (index, href)")
        .withColumn("link", resolve_url("url", "href"))
        .withColumn("link", remove_dot_segments("link"))
        .selectExpr(
            "page_id", "index + 1 AS position", "site_name", "link", "fetched_at"
        )
    )


def product_links(
    pages: DataFrame,
    rules: DataFrame,
    excluded_keywords: Sequence[str] = EXCLUDED_KEYWORDS,
    product_keywords: Sequence[str] = PRODUCT_KEYWORDS,
) -> DataFrame:
    """Extract product links from list pages as a ``url`` with the query string removed.

    Sites with a link validation pattern use only that pattern. Other sites use the keyword lists.
    """
    patterns = rules.select(
        "site_name",
        (col("link_validation_pattern") != "").alias("has_pattern"),
        to_case_insensitive_pattern("link_validation_pattern").alias("pattern"),
    )
    keyword_match = _matches_keywords(product_keywords, excluded_keywords)
    is_product = when(col("has_pattern"), regexp_like("link", "pattern")).otherwise(
        keyword_match
    )
    return _filter_product_links(
        join_site_rules(page_links(join_site_rules(pages, rules)), patterns), is_product
    )


def extract_fixed_layout_links(pages: DataFrame) -> DataFrame:
    """Extract links like :func:`product_links`, for list pages in the built-in layouts."""
    links = page_links(
        pages.withColumn("link_selectors", lit(list(FIXED_LINK_SELECTORS)))
    )
    in_list_layout = _matches_keywords(
        [LIST_LAYOUT_PATH], LIST_LAYOUT_EXCLUDED_KEYWORDS
    )
    in_table_layout = _matches_keywords(
        PRODUCT_KEYWORDS, [*EXCLUDED_KEYWORDS, LIST_LAYOUT_PATH]
    )
    return _filter_product_links(links, in_list_layout | in_table_layout)


def deduplicate_links(links: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate URLs per group, recording the ``first`` occurrence and a ``sightings`` count."""
    return links.groupBy(*group_cols, "url").agg(
        F.min(struct("fetched_at", "page_id", "position")).alias("first"),
        count("*").alias("sightings"),
    )


def _matches_keywords(included: Sequence[str], excluded: Sequence[str]) -> Column:
    """Check that the lowercased ``link`` contains an included keyword and no excluded keyword."""
    include_pattern, exclude_pattern = (
        "|".join(map(re.escape, w)) or "(?!)" for w in (included, excluded)
    )
    return lower("link").rlike(
        f"(?s)^(?!.*(?:{exclude_pattern})).*?(?:{include_pattern})"
    )


def _filter_product_links(links: DataFrame, is_product: Column) -> DataFrame:
    # Filter by exploding a single-element or null array. With `where`, predicate pushdown would
    # inline the entire URL resolution expression once for each reference to the link.
    url = explode(when(is_product, array(strip_query("link"))))
    return links.select(
        "site_name", url.alias("url"), "fetched_at", "page_id", "position"
    )
