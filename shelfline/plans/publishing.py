"""Publish warehouse tables to the catalog for SQL consumers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shelfline.functions.dates import timestamp_ntz_literal
from shelfline.functions.text import strip
from shelfline.operators.inventory import profile_columns
from shelfline.operators.sequences import get_max_key
from shelfline.plans.dimension import merge
from shelfline.plans.steps import run_concurrently
from shelfline.schema import CALENDAR_TABLE, DIMENSION_TABLE, MART_TABLE, STAGING_TABLE
from shelfline.sources.inputs import get_calendar_through
from shelfline.sources.named_tables import BucketSpec, CatalogTables
from shelfline.sources.run_log import RunLog
from shelfline.sources.storage import Location
from shelfline.sources.versioned_table import compute_bucket_count
from shelfline.sources.warehouse import Warehouse

__all__ = ["publish_named_tables"]

PUBLISHED_TABLES = (DIMENSION_TABLE, CALENDAR_TABLE, "dim_brand", MART_TABLE, "etl_log")

# Bucket and sort column added to the published dimension. Holds the trimmed product name.
PRODUCT_KEY = "product_key"


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
    recent_from: datetime | str = datetime(2026, 1, 1),
) -> DataFrame:
    """Merge staging, then publish the dimension, calendar, brands, mart and run log to the catalog.

    Each table is a snapshot under ``published`` and is unaffected by later loads. The dimension is
    bucketed by ``product_key``, so a filter on it reads one bucket and a join on it does not
    shuffle the dimension. Runs since ``recent_from`` are appended as separate files, so queries
    for them can skip the older files. Returns a column profile of the tables, read back from the
    catalog.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    catalog = CatalogTables(warehouse.out_dir / "published", database)
    staged = warehouse.read(STAGING_TABLE)
    dimension = merge(RunLog(warehouse), staged).drop("crawled_at", "date_key")

    def publish_dimension() -> None:
        size_bytes = sum(
            Location(spark, path).size() for path in warehouse.paths(DIMENSION_TABLE)
        )
        bucket_spec = BucketSpec(
            PRODUCT_KEY, compute_bucket_count(spark, size_bytes), PRODUCT_KEY
        )
        keyed = dimension.withColumn(PRODUCT_KEY, strip("product_name"))
        # Unlike repartition, rebalance splits a bucket skewed by a product with many versions.
        bucket_id = pmod(F.hash(PRODUCT_KEY), lit(bucket_spec.count))
        rebalanced = (
            keyed.withColumn("bucket", bucket_id)
            .hint("rebalance", "bucket")
            .drop("bucket")
        )
        catalog.replace(DIMENSION_TABLE, rebalanced, bucket_spec)

    def publish_calendar() -> None:
        max_year = get_max_key(
            staged.selectExpr("year(date(crawled_at)) AS year"), "year"
        )
        catalog.replace(CALENDAR_TABLE, get_calendar_through(warehouse, max_year))

    def publish_log() -> None:
        runs = warehouse.read("etl_log", missing_ok=True)
        is_older = (col("start_time") < timestamp_ntz_literal(recent_from)).eqNullSafe(
            True
        )
        catalog.replace("etl_log", runs.filter(is_older))
        catalog.append("etl_log", runs.filter(~is_older))

    copy_steps = (
        partial(catalog.replace, t, warehouse.read(t))
        for t in ("dim_brand", MART_TABLE)
    )
    run_concurrently(
        spark, publish_dimension, publish_calendar, publish_log, *copy_steps
    )
    return profile_columns(
        {t: catalog.read(t).drop(PRODUCT_KEY) for t in PUBLISHED_TABLES}
    )
