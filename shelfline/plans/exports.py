"""Jobs that export warehouse data to downstream systems as JSON, CSV or database tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.dates import to_date_key, to_local_date
from shelfline.functions.tags import source_key_of
from shelfline.functions.urls import product_slug
from shelfline.operators.counting import observe_counts
from shelfline.operators.layout import repartition_small_table
from shelfline.operators.sightings import latest
from shelfline.plans.steps import run_concurrently
from shelfline.schema import LANDING_TABLE, LISTING_COLUMNS, STAGING_TABLE
from shelfline.sources.csv_files import load_csv, read_csv, write_csv
from shelfline.sources.database import Database
from shelfline.sources.json_files import read_listings, write_listings
from shelfline.sources.scratch import materialize
from shelfline.sources.storage import Location
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = [
    "export_hub_tables",
    "export_listings_by_source",
    "publish_mart_to_database",
    "reload_staging_csv",
]

JDBC_URL_SETTING = "spark.shelfline.jdbcUrl"

_PRICE_HISTORY_COLUMNS = (
    "slug",
    "source",
    "date_key",
    "product_name",
    "brand",
    "sale_price_vnd",
)


def export_listings_by_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all landed listings as JSON, partitioned by retailer, and read the files back."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    listings = repartition_small_table(warehouse.read(LANDING_TABLE), "listing_id")
    with warehouse.output("listings_by_source").new_load() as folder:
        write_listings(listings, folder, "listing_id", by_source=True)
    exported = read_listings(spark, [folder], "listing_id")
    with_source_key = exported.withColumn("source_key", source_key_of("source"))
    return with_source_key.selectExpr("listing_id", "source_key", *LISTING_COLUMNS)


def export_hub_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export staging as product, source, date and price history CSV tables, keyed by slug.

    The four tables are published atomically under ``hub``, and a JSON report records the run's
    status. Returns the price history read back from the exported files.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    try:
        staged = warehouse.read(STAGING_TABLE)
        tables = _build_hub_tables(staged)
        with warehouse.output("hub").new_load() as folder:
            write_tasks = (
                partial(_export_csv, df, folder / name) for name, df in tables.items()
            )
            input_count, *output_counts = run_concurrently(
                spark, staged.count, *write_tasks
            )
    except Exception as error:
        warehouse.report("export_hub_tables", status="failed", error=str(error))
        raise
    row_counts = dict(zip(tables, output_counts))
    warehouse.report(
        "export_hub_tables",
        status="success",
        input_rows=input_count,
        table_rows=row_counts,
    )
    return read_csv(spark, folder / "price_history", tables["price_history"].schema)


def reload_staging_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the distinct staged rows as CSV, then load the files into a typed, keyed table."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = warehouse.read(STAGING_TABLE)
    with warehouse.output("staging_csv").new_load() as folder:
        write_csv(staged.distinct(), folder)
    return load_csv(
        warehouse, read_csv(spark, folder, staged.schema), "reloaded_staging", "row_id"
    )


def publish_mart_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
    table: str = "mart_product",
    append: bool = False,
) -> DataFrame:
    """Write the mart's products to a database table and read back the unexpired rows.

    The JDBC URL comes from ``url`` or the ``spark.shelfline.jdbcUrl`` setting. If neither is set,
    a local session falls back to an embedded database.
    """
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    database = Database(url, options or {}) if url else Database.embedded(spark)
    products = read_table(spark, data_dir, "mart_product")
    database.write(products, table, append)
    return database.read(
        spark,
        table,
        split_by="product_id",
        bounds=products.agg(F.min("product_id"), F.max("product_id")).first(),
        columns=[
            "product_id",
            "product_name",
            "brand_key",
            "price",
            "os",
            "date_collected",
        ],
        where="expired_dt IS NULL",
    )


def _build_hub_tables(staged: DataFrame) -> dict[str, DataFrame]:
    valid_rows = repartition_small_table(
        staged.filter("source IS NOT NULL AND crawled_at IS NOT NULL"), "row_id"
    )
    with_keys = valid_rows.withColumns(
        {
            "slug": product_slug("url", "product_name"),
            "date_key": to_date_key("crawled_at").cast("int"),
        }
    )
    latest_per_day = latest(with_keys, ["slug", "source", "date_key"])
    deduplicated = materialize(
        latest_per_day.selectExpr(
            *_PRICE_HISTORY_COLUMNS, "category", "crawled_at", "row_id"
        )
    )
    daily_prices = deduplicated.filter("slug IS NOT NULL")
    dates = daily_prices.select(
        "date_key", to_local_date("crawled_at").alias("full_date")
    ).distinct()
    return {
        "product": latest(daily_prices, ["slug"]).selectExpr(
            "slug", "product_name", "brand", "category"
        ),
        "source": daily_prices.select("source").distinct(),
        "date": dates.selectExpr(
            "*",
            "year(full_date) AS year",
            "month(full_date) AS month",
            "day(full_date) AS day",
        ),
        "price_history": daily_prices.selectExpr(*_PRICE_HISTORY_COLUMNS),
    }


def _export_csv(table: DataFrame, folder: Location) -> int:
    rows, counts = observe_counts(table)
    write_csv(rows, folder)
    return counts.get["rows"]
