"""Cleaning and data quality queries over the landing table and the crawl folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    lag,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfline.functions.dates import to_local_date
from shelfline.functions.fingerprints import exact_fingerprint
from shelfline.functions.json_text import get_last_value
from shelfline.functions.prices import parse_price, parse_whole_dong
from shelfline.functions.text import has_value, is_junk_name, strip, strip_to_null
from shelfline.operators.cleaning import (
    count_by_url_brand,
    add_crawl_timestamp,
    add_brand_and_category,
)
from shelfline.operators.layout import repartition_small_table
from shelfline.operators.pages import extract_configured_listings
from shelfline.operators.records import (
    explode_records,
    summarize_parsed_files,
    records_to_listings,
    parse_files,
)
from shelfline.operators.schemas import union_sources
from shelfline.schema import (
    JSON_KEYS,
    LANDING_TABLE,
    LISTING_COLUMNS,
    NOT_FOUND,
    NULL_TOKENS,
    SPEC_COLUMNS,
)
from shelfline.sources.crawl_folder import ALL_FILES_GLOB, SITE_FILES_GLOB, name_matches
from shelfline.sources.inputs import crawl_files, read_fetched_pages, read_site_rules
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = [
    "combine_listing_sources",
    "crawl_file_report",
    "field_completeness_drops",
    "landing_load_counts",
    "parse_listing_prices",
    "stamp_crawl_times",
    "tag_brand_and_category",
    "url_brand_counts",
]


def crawl_file_report(
    spark: SparkSession,
    data_dir: str,
    *,
    crawl_dir: str | None = None,
    pattern: str = SITE_FILES_GLOB,
) -> DataFrame:
    """Report the load status and record counts of each crawl file without importing it."""
    files = crawl_files(Warehouse.of(spark, data_dir), crawl_dir, ALL_FILES_GLOB)
    matches_pattern = name_matches("file_name", pattern)
    parsed = parse_files(
        files.withColumn("content", when(matches_pattern, col("content")))
    )
    product_names = transform(
        "records", lambda record: get_last_value(record, JSON_KEYS["product_name"])
    )
    junk_records = zeroifnull(array_size(F.filter(product_names, is_junk_name))).cast(
        "bigint"
    )
    status = when(matches_pattern, col("status")).otherwise("ignored")
    annotated = parsed.withColumns({"status": status, "junk_records": junk_records})
    return summarize_parsed_files(annotated).select(
        "file_name", "status", "records", "junk_records"
    )


def combine_listing_sources(
    spark: SparkSession, data_dir: str, *, crawl_dir: str | None = None
) -> DataFrame:
    """Union the listings from stored pages, crawl files and the landing table.

    ``channel`` and ``origin`` identify where each row came from. Duplicates are kept.
    """
    warehouse = Warehouse.of(spark, data_dir)
    rules = read_site_rules(warehouse, with_labels=True)
    page_listings = extract_configured_listings(
        read_fetched_pages(warehouse, "product"), rules
    )
    file_listings = records_to_listings(
        explode_records(parse_files(crawl_files(warehouse, crawl_dir, SITE_FILES_GLOB)))
    )
    channels = {
        "page": (page_listings, "string(page_id)"),
        "file": (file_listings, "file_name || '#' || position"),
        "landing": (warehouse.read(LANDING_TABLE), "string(listing_id)"),
    }
    return union_sources(
        *(
            listings.selectExpr(
                f"'{channel}' AS channel", f"{origin} AS origin", *LISTING_COLUMNS
            )
            for channel, (listings, origin) in channels.items()
        )
    )


def tag_brand_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw listing's brand and device category from keywords in its name."""
    return add_brand_and_category(_read_landing_table(spark, data_dir)).select(
        "listing_id", "brand", "category"
    )


def parse_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw price with the staging rule, its Vietnamese variant and the mart rule."""
    return _read_landing_table(spark, data_dir).select(
        "listing_id",
        parse_price("price").alias("price_auto"),
        parse_price("price", "vi").alias("price_vi"),
        parse_whole_dong("price").alias("price_mart"),
    )


def stamp_crawl_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's crawl timestamp and date key, and whether its date parsed."""
    return add_crawl_timestamp(_read_landing_table(spark, data_dir)).selectExpr(
        "listing_id", "crawled_at", "date_key", "crawled_at IS NOT NULL AS is_readable"
    )


def url_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings per brand, inferring the brand from the URL."""
    return count_by_url_brand(_read_landing_table(spark, data_dir))


def landing_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, rejected as junk, kept and duplicated per retailer and landing day."""
    fingerprint = when(
        ~is_junk_name("product_name"), exact_fingerprint(LISTING_COLUMNS)
    )
    by_fingerprint = repartition_small_table(
        _read_landing_table(spark, data_dir), "listing_id"
    ).groupBy(
        strip_to_null("source").alias("source"),
        to_local_date("created_at").alias("landing_day"),
        fingerprint.alias("content"),
    )
    kept_count_sql = "sum(if(content IS NULL, 0, count))"
    return (
        by_fingerprint.count()
        .groupBy("source", "landing_day")
        .agg(
            expr("sum(count) AS rows_read"),
            expr(f"sum(count) - {kept_count_sql} AS rows_rejected"),
            expr(f"{kept_count_sql} AS rows_kept"),
            expr(f"{kept_count_sql} - count(content) AS rows_repeated"),
        )
    )


def field_completeness_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fill rates per retailer and field; a drop over 50% suggests a broken selector."""
    fields = ("product_name", "price", *SPEC_COLUMNS)
    null_tokens = (NOT_FOUND, *NULL_TOKENS)
    filled_counts = [
        count_if(has_value(field, null_tokens)).alias(field) for field in fields
    ]
    field_window = Window.partitionBy("source", "field").orderBy("landing_day")
    rate_dropped_sql = "2 * filled::decimal(19) * before.listings < before.filled::decimal(19) * listings"
    return (
        _read_landing_table(spark, data_dir)
        .filter(has_value("source"))
        .groupBy(
            strip("source").alias("source"),
            to_local_date("created_at").alias("landing_day"),
        )
        .agg(count("*").alias("listings"), *filled_counts)
        .unpivot(["source", "landing_day", "listings"], None, "field", "filled")
        .withColumn("before", lag(struct("filled", "listings")).over(field_window))
        .selectExpr(
            "source",
            "landing_day",
            "field",
            "listings",
            "filled",
            "filled / listings AS fill_rate",
            "before.filled / before.listings AS previous_rate",
            f"({rate_dropped_sql}) IS TRUE AS dropped",
        )
    )


def _read_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TABLE)
