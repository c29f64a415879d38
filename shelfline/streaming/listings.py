"""Streaming jobs that read the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from shelfline.functions.dates import to_local_date
from shelfline.functions.fingerprints import exact_fingerprint
from shelfline.functions.text import is_junk_name, strip_to_null
from shelfline.operators.cleaning import drop_junk_rows
from shelfline.schema import LANDING_TABLE, LISTING_COLUMNS
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.feeds import TableStreamSource
from shelfline.streaming.runner import run_stream
from shelfline.streaming.sinks import AppendTableSink, Batch, KeyedTable

__all__ = ["stream_distinct_listings", "stream_hourly_crawl_quality"]


def stream_distinct_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate listings within each landing day and append them to ``distinct_listings``.

    The output table serves as the deduplication state: each batch is anti-joined against the
    fingerprints stored for the days it covers. Unlike streaming ``dropDuplicates``, this needs no
    unbounded state store and removes large numbers of duplicates map-side, before the shuffle.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    source = TableStreamSource(
        warehouse.data_dir, LANDING_TABLE, files_per_batch, every
    )

    def read_listings() -> DataFrame:
        valid_df = drop_junk_rows(source.rows())
        return valid_df.select(
            to_local_date("created_at").alias("landing_day"), *LISTING_COLUMNS
        )

    string_columns_ddl = ", ".join(
        f"{column} string" for column in (*LISTING_COLUMNS, "copy")
    )
    table = AppendTableSink(
        warehouse, "distinct_listings", f"landing_day date, {string_columns_ddl}"
    )

    def append_new_listings(batch_df: DataFrame, batch: Batch) -> None:
        new_df = batch_df.distinct().withColumn(
            "copy", exact_fingerprint(batch_df.columns)
        )
        if batch.number:
            # Safe to collect: one value per calendar day, regardless of batch size.
            days = [
                row.landing_day
                for row in batch_df.select("landing_day").distinct().collect()
            ]
            existing_df = table.read().filter(col("landing_day").isin(days))
            new_df = new_df.join(existing_df, "copy", "left_anti")
        table.append(new_df, batch)

    run_stream(warehouse, table.name, source, read_listings, append_new_listings)
    return table.read().drop("copy")


def stream_hourly_crawl_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of listings, junk names and missing prices per retailer."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    source = TableStreamSource(
        warehouse.data_dir, LANDING_TABLE, files_per_batch, every
    )
    hour_start = expr(
        "date(created_at)::timestamp_ntz + make_dt_interval(0, hour(created_at))"
    )

    def build_hourly_counts() -> DataFrame:
        return (
            source.rows()
            .groupBy(
                strip_to_null("source").alias("source"), hour_start.alias("hour_start")
            )
            .agg(
                count("*").alias("listings"),
                count_if(is_junk_name("product_name")).alias("junk_names"),
                expr(
                    "count_if(price IS NULL OR price NOT RLIKE '[0-9]') AS missing_prices"
                ),
            )
        )

    table_name = "hourly_crawl_quality"
    table = KeyedTable(
        warehouse, table_name, build_hourly_counts().schema, ["source", "hour_start"]
    )
    run_stream(warehouse, table_name, source, build_hourly_counts, table.upsert)
    return table.read()
