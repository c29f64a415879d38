"""Retailer price indices, adjusted for differences in product assortment.

The model is ``log price = product level + retailer effect``, fitted by alternating least squares:
each iteration updates all levels, then all effects, to the mean residual given the other term.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, exp, expr, lit

from shelfline.operators.quantiles import compute_medians
from shelfline.operators.sightings import OFFER_KEY, filter_named
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.schema import STAGING_TABLE
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import read_table

__all__ = ["retailer_price_levels"]

# Prices below this threshold, in VND, are treated as parsing errors.
MIN_PRICE = 10_000

# Maximum number of retailers that fit in a single integer bitmask per product.
MAX_OVERLAP_RETAILERS = 63


def retailer_price_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    sweeps: int = 20,
    few_retailers: int = MAX_OVERLAP_RETAILERS,
) -> DataFrame:
    """Compute each retailer's ``price_index`` over shared products, with a geometric mean of 1."""
    staging_df = read_table(spark, data_dir, STAGING_TABLE)
    valid_df = filter_named(
        staging_df.filter(f"source IS NOT NULL AND sale_price_vnd >= {MIN_PRICE}")
    )
    prices = valid_df.select("row_id", *OFFER_KEY, "sale_price_vnd").distinct()
    median_prices = compute_medians(prices, OFFER_KEY, "sale_price_vnd")
    all_offers = materialize(
        median_prices.selectExpr(*OFFER_KEY, "ln(median) AS log_price")
    )
    shared_products = all_offers.groupBy("product_name").count().filter("count > 1")
    offers = all_offers.join(shared_products, "product_name", "left_semi")

    retailers = materialize(offers.groupBy("source").agg(count("*").alias("offers")))
    retailer_names = [row.source for row in retailers.take(few_retailers + 1)]
    if 0 < len(retailer_names) <= few_retailers:
        effects = _fit_effects_by_overlaps(offers, retailers, retailer_names, sweeps)
    else:
        effects = _fit_effects_by_joins(
            materialize(offers), retailers, sweeps if retailer_names else 0
        )
    mean_effect = effects.agg(avg("effect")).scalar()
    price_index = exp(col("effect") - mean_effect)
    return effects.select("source", "offers", price_index.alias("price_index"))


def _fit_effects_by_overlaps(
    offers: DataFrame, retailers: DataFrame, retailer_names: list[str], sweeps: int
) -> DataFrame:
    """Fit retailer effects by aggregating the offers once and iterating on the driver.

    Each iteration is linear in the effects: ``effects = premium + overlap @ effects``, where
    ``premium`` is a retailer's mean deviation from its products' mean log prices and ``overlap`` is
    each retailer's weight in those means. Both can be computed from aggregates per set of
    retailers stocking a product.
    """
    retailer_index = array_position(lit(retailer_names), col("source")).cast("int") - 1
    indexed_offers = offers.withColumn("slot", retailer_index)
    products = indexed_offers.groupBy("product_name").agg(
        expr("bit_or(shiftleft(1L, slot)) AS stockists"),
        avg("log_price").alias("level"),
    )
    share_template = "sum(products * getbit(stockists, {}) / bit_count(stockists))"
    shares_sql = ", ".join(map(share_template.format, range(len(retailer_names))))
    overlaps = (
        products.groupBy("stockists")
        .agg(count("*").alias("products"), F.sum("level").alias("levels"))
        .selectExpr("*", f"explode(sequence(0, {len(retailer_names) - 1})) AS slot")
        .filter("getbit(stockists, slot) = 1")
        .groupBy("slot")
        .agg(
            expr("sum(levels) / sum(products) AS level"),
            expr(f"array({shares_sql}) AS shares"),
        )
    )
    mean_log_prices = indexed_offers.groupBy("slot").agg(
        avg("log_price").alias("log_price")
    )
    # Safe to collect: one row per retailer, and the caller has checked that there are few.
    summary = sorted(overlaps.join(mean_log_prices, "slot").collect())

    premium = np.array([row.log_price - row.level for row in summary])
    overlap = np.array([np.divide(row.shares, sum(row.shares)) for row in summary])
    effects = np.zeros(len(retailer_names))
    for _ in range(sweeps):
        effects = premium + overlap @ effects
    return retailers.withColumn("effect", lit(effects.tolist())[retailer_index])


def _fit_effects_by_joins(
    offers: DataFrame, retailers: DataFrame, sweeps: int
) -> DataFrame:
    """Fit retailer effects with two joins per iteration. Scales to any number of retailers."""
    effects = retailers.withColumn("effect", lit(0.0))
    hot_keys = {key: find_hot_keys(offers, [key]) for key in OFFER_KEY}

    def join_offers(lookup_df: DataFrame, join_key: str) -> DataFrame:
        return salted_join(offers, lookup_df, [join_key], hot=hot_keys[join_key])

    for _ in range(sweeps):
        by_product = join_offers(effects, "source").groupBy("product_name")
        levels = by_product.agg(expr("avg(log_price - effect) AS level"))
        by_retailer = join_offers(levels, "product_name").groupBy("source")
        effect = expr("avg(log_price - level) AS effect")
        effects = materialize(
            by_retailer.agg(count("*").alias("offers"), effect), as_table=True
        )
    return effects
