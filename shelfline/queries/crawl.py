"""Queries that parse stored pages with each site's rules and find the URLs left to crawl."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfline.functions.dates import to_local_date
from shelfline.functions.urls import strip_query
from shelfline.operators.links import (
    deduplicate_links,
    extract_fixed_layout_links,
    page_links,
    product_links,
)
from shelfline.operators.pages import parse_product_pages, spec_pairs
from shelfline.operators.picks import top_per_key
from shelfline.operators.site_rules import SELECTOR_KEYS, join_site_rules, map_labels
from shelfline.sources.inputs import read_fetched_pages, read_site_rules
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = [
    "attach_site_rules",
    "discover_fixed_layout_links",
    "discover_product_links",
    "extract_name_and_price",
    "extract_page_links",
    "extract_spec_pairs",
    "first_links_per_site",
    "map_spec_labels",
    "unfetched_product_links",
]

Sites = Sequence[str] | None


def attach_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page of an active site to its effective selectors and link pattern."""
    warehouse = Warehouse.of(spark, data_dir)
    pages = join_site_rules(warehouse.read("crawl_pages"), read_site_rules(warehouse))
    return pages.selectExpr(
        "page_id", "site_id", "link_validation_pattern", *SELECTOR_KEYS
    )


def extract_page_links(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Extract absolute links from list pages using each site's selectors, in document order."""
    warehouse = Warehouse.of(spark, data_dir)
    pages = join_site_rules(
        read_fetched_pages(warehouse, "list"), read_site_rules(warehouse, sites)
    )
    return page_links(pages).drop("fetched_at")


def discover_product_links(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Return each site's distinct product URLs with their first occurrence and occurrence count."""
    return _summarize_discovered_links(_read_product_links(spark, data_dir, sites))


def discover_fixed_layout_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct product URLs from list pages with built-in layouts; needs no site rules."""
    return _summarize_discovered_links(
        extract_fixed_layout_links(
            read_fetched_pages(Warehouse.of(spark, data_dir), "list")
        )
    )


def first_links_per_site(
    spark: SparkSession, data_dir: str, *, limit: int = 20, sites: Sites = None
) -> DataFrame:
    """Return the first ``limit`` product URLs per site and day for a capped crawl; 0 means all."""
    group_keys = ["site_name", "crawl_day"]
    links = _read_product_links(spark, data_dir, sites).withColumn(
        "crawl_day", to_local_date("fetched_at")
    )
    ranked = top_per_key(
        deduplicate_links(links, group_keys), group_keys, ["first"], limit
    )
    return ranked.select(*group_keys, "place", "url")


def unfetched_product_links(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Return discovered product URLs that have no stored page yet, for resuming a crawl."""
    attempts = (
        read_table(spark, data_dir, "crawl_pages")
        .filter("page_kind = 'product'")
        .groupBy("site_name", strip_query("url").alias("url"))
        .agg(
            count("*").alias("failed_attempts"),
            count("html").alias("stored"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
    return (
        discover_product_links(spark, data_dir, sites=sites)
        .join(attempts, ["site_name", "url"], "left")
        .fillna(0, ["failed_attempts", "stored"])
        .filter("stored = 0")
        .select("site_name", "url", "sightings", "failed_attempts", "last_attempt_at")
    )


def extract_name_and_price(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Extract the name and price text from each product page using its site's fallback selectors."""
    warehouse = Warehouse.of(spark, data_dir)
    rules = read_site_rules(warehouse, sites).withColumn(
        "row_selectors", F.slice("row_selectors", 1, 0)
    )
    pages = join_site_rules(read_fetched_pages(warehouse, "product"), rules)
    return parse_product_pages(pages, ["page_id"]).drop("pairs")


def extract_spec_pairs(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Extract the raw label-value pairs from each product page's spec table or spec list."""
    warehouse = Warehouse.of(spark, data_dir)
    pairs = spec_pairs(
        read_fetched_pages(warehouse, "product"), read_site_rules(warehouse, sites)
    )
    return pairs.drop("site_name")


def map_spec_labels(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Return each site's spec labels with their mapping rule and field, or null if unmapped."""
    warehouse = Warehouse.of(spark, data_dir)
    rules = read_site_rules(warehouse, sites, with_labels=True)
    pairs = spec_pairs(read_fetched_pages(warehouse, "product"), rules)
    label_counts = pairs.groupBy("site_name", "label").agg(count("*").alias("pairs"))
    mapped = map_labels(label_counts, rules)
    return mapped.select("site_name", "label", "mapping_id", "field_name", "pairs")


def _read_product_links(spark: SparkSession, data_dir: str, sites: Sites) -> DataFrame:
    warehouse = Warehouse.of(spark, data_dir)
    return product_links(
        read_fetched_pages(warehouse, "list"), read_site_rules(warehouse, sites)
    )


def _summarize_discovered_links(links: DataFrame) -> DataFrame:
    return deduplicate_links(links, ["site_name"]).selectExpr(
        "site_name",
        "url",
        "first.page_id AS first_page_id",
        "first.position AS first_position",
        "sightings",
    )
