"""Approximate aggregates using fixed-size sketches, which avoid shuffling every distinct value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from shelfline.functions.dates import week_start
from shelfline.functions.text import has_value, strip
from shelfline.functions.urls import normalize_page_url
from shelfline.schema import LANDING_TABLE, NOT_FOUND, STAGING_TABLE
from shelfline.sources.warehouse import read_table

__all__ = [
    "approx_distinct_products",
    "approx_overcrawled_urls",
    "approx_price_quantiles",
]

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_PERCENTILES = (10, 50, 90, 99)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per retailer and week; a null key marks a total row.

    One HyperLogLog sketch is built per retailer and week, and the totals merge those sketches.
    """
    weekly_sketches = (
        read_table(spark, data_dir, LANDING_TABLE)
        .filter(has_value("source") & has_value("product_name", [NOT_FOUND]))
        .groupBy(
            strip("source").alias("source"),
            week_start("created_at").alias("week_start"),
        )
        .agg(
            count("*").alias("listings"),
            hll_sketch_agg(strip("product_name"), _HLL_PRECISION).alias("names"),
        )
    )
    return weekly_sketches.cube("source", "week_start").agg(
        F.sum("listings").alias("listings"),
        hll_sketch_estimate(hll_union_agg("names")).alias("approx_products"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per brand and category over all priced staged listings."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    quantile_exprs = [
        f"bands[{index}] AS p{percent}" for index, percent in enumerate(_PERCENTILES)
    ]
    return (
        read_table(spark, data_dir, STAGING_TABLE)
        .filter("sale_price_vnd > 0")
        .groupBy("brand", "category")
        .agg(
            count("*").alias("prices"),
            percentile_approx("sale_price_vnd", quantiles, _QUANTILE_ACCURACY).alias(
                "bands"
            ),
        )
        .selectExpr("brand", "category", "prices", *quantile_exprs)
    )


def approx_overcrawled_urls(
    spark: SparkSession, data_dir: str, *, one_in: int = 200
) -> DataFrame:
    """Find heavy-hitter URLs that account for at least ``1 / one_in`` of landed listings.

    A frequent-items sketch yields a few hundred candidates with no false negatives; a second pass
    counts only those candidates.
    """
    landed = read_table(spark, data_dir, LANDING_TABLE).filter(
        col("url").rlike(r"(?U)^\s*http")
    )
    urls = landed.select(normalize_page_url("url").alias("url"))
    sketch = urls.freqItems(["url"], support=1 / (one_in + 1))
    candidates = sketch.selectExpr("explode(url_freqItems) AS candidate")
    counts = (
        urls.join(broadcast(candidates), col("url") == col("candidate"), "left")
        .groupBy(col("candidate").alias("url"))
        .agg(count("*").alias("approx_listings"))
    )
    # This global aggregate is small: at most one row per candidate, plus one for all other URLs.
    summary = counts.selectExpr(
        "collect_list(struct(*)) AS urls", "sum(approx_listings) AS total"
    )
    return (
        summary.selectExpr("inline(urls)", "total")
        .filter(f"url IS NOT NULL AND approx_listings * {one_in} >= total")
        .drop("total")
    )
