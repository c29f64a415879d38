"""Retailer assortment over time. Uses staging because the dimension does not record delistings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, row_number, struct

from shelfline.operators.layout import materialize_and_broadcast_if_small
from shelfline.operators.sightings import OFFER_KEY, OFFER_DAY_KEY, listed
from shelfline.schema import STAGING_TABLE
from shelfline.sources.warehouse import read_table

__all__ = ["assortment_churn", "listing_availability_spells"]


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, new, relisted and delisted products per retailer and crawl day."""
    last_listed = lag("crawl_day").over(
        Window.partitionBy(*OFFER_KEY).orderBy("crawl_day")
    )
    daily_counts = (
        _read_daily_presence(spark, data_dir)
        .withColumn("last_listed", last_listed)
        .groupBy("source", "crawl_day", "last_listed")
        .count()
        .groupBy("source", "crawl_day")
        .agg(
            expr("sum(count) AS listed"),
            expr("sum(if(last_listed IS NULL, count, 0)) AS first_seen"),
            expr("max(struct(last_listed, count)) AS most_recent"),
        )
    )
    window = Window.partitionBy("source").orderBy("crawl_day")
    lagged = daily_counts.withColumn(
        "before", lag(struct("crawl_day", "listed")).over(window)
    )
    retained_expr = (
        "if(most_recent.last_listed = before.crawl_day, most_recent.count, 0)"
    )
    return lagged.selectExpr(
        "source",
        "crawl_day",
        "listed",
        "first_seen",
        f"listed - first_seen - {retained_expr} AS returned",
        f"coalesce(before.listed, 0) - {retained_expr} AS gone",
    )


def listing_availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive crawl days on which each retailer listed each product.

    Uses gaps-and-islands over each retailer's own crawl days. All days in a period share the same
    ``later_misses``: the number of subsequent crawls that did not list the product.
    """
    newest_first = desc("crawl_day")
    crawl_rank = row_number().over(Window.partitionBy("source").orderBy(newest_first))
    listing_rank = row_number().over(
        Window.partitionBy(*OFFER_KEY).orderBy(newest_first)
    )
    presence = _read_daily_presence(spark, data_dir)
    crawls = (
        presence.select("source", "crawl_day")
        .distinct()
        .withColumn("crawls_ago", crawl_rank)
    )
    return (
        presence.join(
            materialize_and_broadcast_if_small(crawls), ["source", "crawl_day"]
        )
        .withColumn("later_misses", col("crawls_ago") - listing_rank)
        .groupBy(*OFFER_KEY, "later_misses")
        .agg(
            F.min("crawl_day").alias("first_day"),
            F.max("crawl_day").alias("last_day"),
            count("*").alias("crawl_days"),
        )
        .selectExpr(
            *OFFER_KEY,
            "first_day",
            "last_day",
            "crawl_days",
            "later_misses = 0 AS is_open",
        )
    )


def _read_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, retailer and day, so window sizes are bounded by day count."""
    return (
        listed(read_table(spark, data_dir, STAGING_TABLE))
        .select(*OFFER_DAY_KEY)
        .distinct()
    )
