"""Filters and daily aggregates of staged rows, shared by the dimension load and price analyses."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfline.functions.dates import to_local_date
from shelfline.functions.text import has_value, strip
from shelfline.operators.picks import latest_per_key

OFFER_KEY = ("product_name", "source")
OFFER_DAY_KEY = (*OFFER_KEY, "crawl_day")

# Sort key whose maximum is the most recently crawled row; ties go to the row loaded first.
RECENCY_ORDER = "struct(crawled_at, ~row_id AS earliness)"


def filter_named(df: DataFrame) -> DataFrame:
    """Keep rows that have a product name (the natural key) and strip its whitespace."""
    return df.filter(has_value("product_name")).withColumn(
        "product_name", strip("product_name")
    )


def filter_dated(staged_df: DataFrame) -> DataFrame:
    """Keep rows that have a product name and crawl time, and add ``crawl_day``."""
    timestamped_df = staged_df.filter("crawled_at IS NOT NULL")
    return filter_named(timestamped_df).withColumn(
        "crawl_day", to_local_date("crawled_at")
    )


def filter_by_crawl_days(
    staged_df: DataFrame, days: Sequence[date], time_column: str = "crawled_at"
) -> DataFrame:
    """Keep rows from the given days. Only ``crawl_day`` partitioning avoids a full scan."""
    if "crawl_day" in staged_df.columns:
        staged_df = staged_df.filter(col("crawl_day").isin(*days)).drop("crawl_day")
    day_predicates = (
        f"{time_column} >= TIMESTAMP_NTZ '{day}' AND {time_column} < TIMESTAMP_NTZ '{day + timedelta(1)}'"
        for day in days
    )
    return staged_df.filter(" OR ".join(day_predicates))


def listed(staged_df: DataFrame) -> DataFrame:
    """Keep rows that have a product name, retailer and crawl time, and add ``crawl_day``."""
    return filter_dated(staged_df.filter("source IS NOT NULL"))


def filter_priced(staged_df: DataFrame) -> DataFrame:
    """Keep the :func:`listed` rows that have a positive price."""
    return listed(staged_df.filter("sale_price_vnd > 0"))


def latest(
    df: DataFrame, key: Sequence[str], tiebreakers: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest row per key. A crawl's rows share a timestamp, so load order breaks ties."""
    return latest_per_key(df, key, "crawled_at", tiebreakers)


def daily_prices(staged_df: DataFrame) -> DataFrame:
    """Return the latest priced row per product, retailer and day.

    This leaves at most one row per offer and calendar day, so windows partitioned by offer stay
    small regardless of crawl frequency.
    """
    return latest(filter_priced(staged_df), OFFER_DAY_KEY)


def compute_daily_price_ranges(staged_df: DataFrame) -> DataFrame:
    """Compute the closing, lowest and highest price per product, retailer and day."""
    deduplicated_df = (
        filter_priced(staged_df)
        .select(*OFFER_DAY_KEY, "row_id", "crawled_at", "sale_price_vnd")
        .distinct()
    )
    return deduplicated_df.groupBy(*OFFER_DAY_KEY).agg(
        expr(f"max_by(sale_price_vnd, {RECENCY_ORDER}) AS closing_price"),
        F.min("sale_price_vnd").alias("low_price"),
        F.max("sale_price_vnd").alias("high_price"),
        count("*").alias("sightings"),
    )
