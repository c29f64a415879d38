"""Pre-load validation and dry-run queries over the staging table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from shelfline.functions.dates import to_local_date
from shelfline.functions.fingerprints import record_hash
from shelfline.functions.specs import gigabytes, milliamp_hours
from shelfline.functions.text import strip_placeholder_to_null
from shelfline.functions.urls import slugify, url_slug
from shelfline.operators.calendar import filter_outside_calendar
from shelfline.operators.cleaning import build_length_report
from shelfline.operators.layout import repartition_small_table
from shelfline.operators.sightings import filter_by_crawl_days, filter_named
from shelfline.operators.versions import (
    DEFAULT_RUN_TIME,
    classify_changes,
    compare_daily_snapshots,
    build_snapshot,
)
from shelfline.schema import DIMENSION_TABLE, SPEC_COLUMNS, STAGING_TABLE
from shelfline.sources.inputs import read_archived_days, read_staged_days, read_calendar
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = [
    "best_known_product_specs",
    "check_staging_types",
    "classify_product_changes",
    "compare_staging_with_dimension",
    "parse_spec_numbers",
    "preview_pending_changes",
    "product_slug_keys",
    "staging_snapshot",
    "unmatched_calendar_days",
]


def check_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staging columns fit their declared string lengths and which need a wider type."""
    return build_length_report(_staged(spark, data_dir))


def unmatched_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged crawl days missing from the calendar, with affected row and retailer counts."""
    calendar = read_calendar(Warehouse.of(spark, data_dir))
    by_day_and_source = _staged(spark, data_dir).groupBy(
        to_local_date("crawled_at").alias("crawl_day"), "source"
    )
    return (
        filter_outside_calendar(by_day_and_source.count(), calendar, "crawl_day")
        .groupBy("crawl_day")
        .agg(F.sum("count").alias("unmatched_rows"), count("source").alias("sources"))
    )


def staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged row for each product, with its record hash."""
    return build_snapshot(_staged(spark, data_dir)).select(
        "product_name",
        "row_id",
        "source",
        "sale_price_vnd",
        "crawled_at",
        record_hash().alias("record_hash"),
    )


def product_slug_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a natural key for each staged row from its URL, falling back to the product name."""
    slug_source_sql = "nvl2(from_url, 'url', nvl2(slug, 'name', NULL)) AS made_from"
    return (
        _staged(spark, data_dir)
        .select("row_id", "url", "product_name")
        .distinct()
        .withColumn("from_url", url_slug("url"))
        .withColumn("slug", coalesce("from_url", slugify("product_name")))
        .selectExpr("row_id", "slug", slug_source_sql)
    )


def parse_spec_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's RAM, storage and battery text into numbers in standard units."""
    specs = (
        _staged(spark, data_dir).select("row_id", "ram", "rom", "battery").distinct()
    )
    return specs.select(
        "row_id",
        gigabytes("ram").alias("ram_gb"),
        gigabytes("rom").alias("storage_gb"),
        milliamp_hours("battery").alias("battery_mah"),
    )


def classify_product_changes(
    spark: SparkSession, data_dir: str, *, run_time: datetime | str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Classify staged products as new, unchanged, late or changed against the current dimension."""
    return _classify_staged_changes(spark, data_dir, run_time).select(
        "product_name", "row_id", "current_product_id", "change_type", "next_version_no"
    )


def preview_pending_changes(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` versions the next merge would insert, ordered by product name."""
    pending = _classify_staged_changes(spark, data_dir, DEFAULT_RUN_TIME).filter(
        "next_version_no IS NOT NULL"
    )
    preview = pending.orderBy("product_name").limit(limit)
    # The limit is applied first, so only a few rows are collected into an array for numbering.
    version_struct_sql = "struct(product_name, sale_price_vnd, brand, crawled_at, next_version_no AS version_no)"
    return (
        preview.selectExpr(
            f"sort_array(collect_list({version_struct_sql})) AS versions"
        )
        .selectExpr("posexplode(versions) AS (index, version)")
        .selectExpr("index + 1 AS place", "version.*")
    )


def compare_staging_with_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    crawl_day: date | str | None = None,
    days: str | None = None,
    archived: str | None = None,
) -> DataFrame:
    """Dry-run the dimension load for each crawl day, or only for ``crawl_day`` if given.

    ``days`` selects staged days with a SQL predicate on the calendar columns; ``archived`` selects
    days from the archive instead. Tables partitioned by day are pruned to the selected days.
    """
    warehouse = Warehouse.of(spark, data_dir)
    if archived:
        staged = read_archived_days(warehouse, archived)
    elif days:
        staged = read_staged_days(warehouse, days)
    else:
        staged = warehouse.read_by_day(STAGING_TABLE)
    if crawl_day is not None:
        staged = filter_by_crawl_days(staged, [date.fromisoformat(str(crawl_day))])
    return compare_daily_snapshots(
        repartition_small_table(staged, "row_id"),
        _open_dimension(spark, data_dir).open_rows(),
    )


def best_known_product_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with the most frequent value of each spec.

    Ties are broken by the most recently seen value. Rows with identical specs are pre-aggregated,
    so only distinct spec combinations are exploded into individual values.
    """
    observations = _staged(spark, data_dir).selectExpr(
        "row_id", "product_name", "crawled_at", *SPEC_COLUMNS
    )
    combination_counts = (
        filter_named(observations.distinct())
        .groupBy("product_name", *SPEC_COLUMNS)
        .agg(count("*").alias("votes"), F.max("crawled_at").alias("last_seen"))
    )
    value_counts = (
        combination_counts.selectExpr(
            "*", f"posexplode(array({', '.join(SPEC_COLUMNS)})) AS (spec, value)"
        )
        .groupBy(
            "product_name", "spec", strip_placeholder_to_null("value").alias("value")
        )
        .agg(F.sum("votes").alias("votes"), F.max("last_seen").alias("last_seen"))
    )
    age_sql = "TIMESTAMP_NTZ '1970-01-01' - last_seen"
    rank_sql = f"struct(-votes AS fewer, last_seen IS NULL AS undated, {age_sql} AS age, value)"
    mode_aggs = (
        expr(
            f"min(if(spec = {index} AND value IS NOT NULL, rank, NULL)).value AS {spec}"
        )
        for index, spec in enumerate(SPEC_COLUMNS)
    )
    return (
        value_counts.selectExpr("*", f"{rank_sql} AS rank")
        .groupBy("product_name")
        .agg(expr("sum(if(spec = 0, votes, 0)) AS sightings"), *mode_aggs)
    )


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING_TABLE)


def _classify_staged_changes(
    spark: SparkSession, data_dir: str, run_time: datetime | str
) -> DataFrame:
    dimension = _open_dimension(spark, data_dir)
    snapshot = dimension.aligned(build_snapshot(_staged(spark, data_dir)))
    return classify_changes(snapshot, dimension.open_rows(), run_time)


def _open_dimension(spark: SparkSession, data_dir: str) -> VersionedTable:
    warehouse = Warehouse.of(spark, data_dir)
    return VersionedTable(warehouse, DIMENSION_TABLE, warehouse.read(DIMENSION_TABLE))
