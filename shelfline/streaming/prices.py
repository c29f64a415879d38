"""Streaming jobs that read staged price observations, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from shelfline.operators.sightings import (
    OFFER_KEY,
    OFFER_DAY_KEY,
    RECENCY_ORDER,
    filter_priced,
)
from shelfline.schema import MONEY_TYPE, STAGING_TABLE
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.feeds import TableStreamSource
from shelfline.streaming.runner import run_stream
from shelfline.streaming.sinks import Batch, KeyedTable

__all__ = ["stream_latest_prices", "stream_price_drop_alerts"]


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest price per product and retailer. Late rows never overwrite newer ones."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    source = TableStreamSource(
        warehouse.data_dir, STAGING_TABLE, files_per_batch, every
    )
    latest = expr(
        f"max_by(struct(row_id, sale_price_vnd, url, crawled_at), {RECENCY_ORDER}) AS latest"
    )

    def build_latest_prices() -> DataFrame:
        return (
            filter_priced(source.rows())
            .groupBy(*OFFER_KEY)
            .agg(latest, F.min("crawled_at").alias("first_seen_at"))
            .select(*OFFER_KEY, "latest.*", "first_seen_at")
        )

    table = KeyedTable(
        warehouse, "latest_prices", build_latest_prices().schema, OFFER_KEY
    )
    run_stream(warehouse, "latest_prices", source, build_latest_prices, table.upsert)
    return table.read()


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    drop_percent: int = 10,
    days: int = 7,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert for each day an offer closes at least ``drop_percent`` below its recent high.

    The recent high covers the preceding ``days`` days. The stream maintains ``daily_prices``, and
    each batch re-evaluates only the days its changes can affect, so a late-arriving row may raise
    or retract an alert.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    source = TableStreamSource(
        warehouse.data_dir, STAGING_TABLE, files_per_batch, every
    )

    def build_closing_prices() -> DataFrame:
        return (
            filter_priced(source.rows())
            .groupBy(*OFFER_DAY_KEY)
            .agg(expr(f"max_by(sale_price_vnd, {RECENCY_ORDER}) AS sale_price_vnd"))
        )

    price_schema = build_closing_prices().schema.toDDL()
    prices = KeyedTable(
        warehouse, "daily_prices", price_schema, OFFER_DAY_KEY, order="crawl_day"
    )
    alert_schema = f"{price_schema}, recent_high {MONEY_TYPE}"
    alerts = KeyedTable(warehouse, "price_drop_alerts", alert_schema, OFFER_DAY_KEY)

    offer_window = Window.partitionBy(*OFFER_KEY).orderBy(unix_date("crawl_day"))
    recent_high = F.max("sale_price_vnd").over(offer_window.rangeBetween(-days, -1))
    no_price_drop = expr(
        f"(sale_price_vnd * 100 <= recent_high * {100 - drop_percent}) IS NOT TRUE"
    )

    def update_alerts(batch_df: DataFrame, batch: Batch) -> None:
        prices.upsert(batch_df, batch)
        changed_df = prices.written_by(batch)
        date_bounds = (
            F.min("crawl_day").alias("first"),
            F.max("crawl_day").alias("last"),
        )
        first_day, last_day = changed_df.agg(*date_bounds).first()
        if first_day is None:
            alerts.skip(batch)
            return
        date_filter = f"crawl_day BETWEEN DATE '{first_day}' - {days} AND DATE '{last_day}' + {days}"
        offer_bounds_df = changed_df.groupBy(*OFFER_KEY).agg(*date_bounds)
        # Each offer has one row per day, so there are no hot keys to salt.
        candidates_df = (
            prices.read(
                matching=offer_bounds_df.select(*OFFER_KEY), hot={}, scan=date_filter
            )
            .join(offer_bounds_df, list(OFFER_KEY))
            .filter(f"crawl_day BETWEEN first - {days} AND last + {days}")
            .withColumn("recent_high", recent_high)
            .filter("crawl_day >= first")
        )
        alerts.upsert(candidates_df.drop("first", "last"), batch, delete=no_price_drop)

    run_stream(
        warehouse, "price_drop_alerts", source, build_closing_prices, update_alerts
    )
    return alerts.read()
