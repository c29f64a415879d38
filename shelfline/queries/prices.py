"""Price analytics over the staging table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, struct

from shelfline.functions.dates import week_start
from shelfline.functions.specs import gigabytes
from shelfline.operators.picks import top_per_key
from shelfline.operators.quantiles import (
    median_agg,
    compute_medians,
    add_cumulative_counts,
)
from shelfline.operators.sightings import (
    OFFER_KEY,
    daily_prices,
    latest,
    filter_named,
    filter_priced,
)
from shelfline.operators.skew import salted_join
from shelfline.schema import STAGING_TABLE
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import read_table

__all__ = [
    "cheapest_offers_per_segment",
    "cross_retailer_price_gaps",
    "price_change_events",
    "price_outliers",
    "weekly_price_rollup",
]


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price changes per product and retailer, with how long the old price lasted."""
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("crawl_day")
    return (
        daily_prices(_staged(spark, data_dir))
        .selectExpr(*OFFER_KEY, "crawl_day", "sale_price_vnd AS new_price")
        .withColumn("old_price", lag("new_price").over(offer_window))
        .filter("new_price IS DISTINCT FROM old_price")
        .withColumn("held_since", lag("crawl_day").over(offer_window))
        .filter("old_price IS NOT NULL")
        .selectExpr(
            *OFFER_KEY,
            "crawl_day",
            "old_price",
            "new_price",
            "double(new_price) / double(old_price) AS price_ratio",
            "datediff(crawl_day, held_since) AS days_held",
        )
    )


def cross_retailer_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest and highest price for each product and day with multiple retailers."""
    return (
        daily_prices(_staged(spark, data_dir))
        .groupBy("product_name", "crawl_day")
        .agg(
            expr("count(*) AS sources"),
            expr("min(struct(sale_price_vnd, source)).source AS cheapest_source"),
            expr("min(sale_price_vnd) AS min_price"),
            expr("min(struct(-sale_price_vnd, source)).source AS dearest_source"),
            expr("max(sale_price_vnd) AS max_price"),
        )
        .filter("sources >= 2")
        .selectExpr("*", "double(max_price) / double(min_price) AS price_ratio")
    )


def weekly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts and exact price statistics by week, brand and category."""
    rollup_columns = ["week_start", "brand", "category"]
    price_counts = materialize(
        daily_prices(_staged(spark, data_dir))
        .withColumn("week_start", week_start("crawl_day"))
        .groupBy(*rollup_columns, "product_name", col("sale_price_vnd").alias("price"))
        .count()
    )

    def rollup_counts(value_column: str) -> DataFrame:
        """Count daily prices per ``value_column`` value within each rollup group (``cell``)."""
        grouping_sets = [
            [*rollup_columns[:depth], value_column]
            for depth in range(len(rollup_columns) + 1)
        ]
        level_names_sql = "array('category', 'brand', 'week', 'all')"
        level_sql = f"{level_names_sql}[{' + '.join(f'grouping({column})' for column in rollup_columns)}] AS level"
        grouped = price_counts.groupingSets(
            grouping_sets, *rollup_columns, value_column
        )
        return grouped.agg(expr(level_sql), F.sum("count").alias("count")).select(
            struct("level", *rollup_columns).alias("cell"), value_column, "count"
        )

    product_counts = (
        rollup_counts("product_name").groupBy("cell").agg(count("*").alias("products"))
    )
    price_stats = (
        add_cumulative_counts(rollup_counts("price"), ["cell"], "price")
        .groupBy("cell")
        .agg(
            expr("sum(count) AS prices"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
            expr("double(sum(price * count)) / sum(count) AS avg_price"),
            median_agg("price").cast("double").alias("median_price"),
        )
    )
    return product_counts.join(price_stats, "cell").selectExpr(
        "cell.*", "* EXCEPT (cell)"
    )


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 5, least_sightings: int = 3
) -> DataFrame:
    """Return staged prices far above or below the product's median, which are likely parse errors."""
    staged = _staged(spark, data_dir).filter("sale_price_vnd > 0")
    prices = materialize(
        filter_named(
            staged.select("row_id", "product_name", "sale_price_vnd")
        ).distinct()
    )
    medians = compute_medians(prices, ["product_name"], "sale_price_vnd")
    direction_sql = f"""CASE WHEN sale_price_vnd > {factor} * median THEN 'high'
                         WHEN sale_price_vnd * {factor} < median THEN 'low' END AS direction"""
    return (
        salted_join(
            prices, medians.filter(f"values >= {least_sightings}"), ["product_name"]
        )
        .selectExpr(*prices.columns, "double(median) AS median_price", direction_sql)
        .filter("direction IS NOT NULL")
    )


def cheapest_offers_per_segment(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return the cheapest of the latest offers for each category, RAM and storage combination."""
    size_columns = {"ram_gb": gigabytes("ram"), "storage_gb": gigabytes("rom")}
    segment_columns = ["category", *size_columns]
    offers = latest(filter_priced(_staged(spark, data_dir)), OFFER_KEY).withColumns(
        size_columns
    )
    cheapest = top_per_key(
        offers, segment_columns, ["sale_price_vnd", *OFFER_KEY], limit
    )
    return cheapest.dropna(subset=list(size_columns)).select(
        *segment_columns, "place", *OFFER_KEY, "sale_price_vnd"
    )


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING_TABLE)
