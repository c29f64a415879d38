"""Audits and point-in-time queries over the product dimension's SCD2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    expr,
    struct,
    transform,
    when,
)

from shelfline.functions.text import strip, strip_columns_to_array
from shelfline.operators.intervals import lookup_as_of
from shelfline.operators.picks import first_per_key
from shelfline.operators.sequences import scan_groups
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.operators.versions import get_current_versions
from shelfline.schema import (
    ATTRIBUTE_COLUMNS,
    DIMENSION_TABLE,
    NOT_FOUND,
    STAGING_TABLE,
    VERSION_COLUMNS,
)
from shelfline.sources.warehouse import read_table

__all__ = [
    "audit_dimension_integrity",
    "compact_scrape_failure_versions",
    "current_products",
    "monthly_catalog_snapshots",
    "version_at_crawl_time",
    "version_attribute_changes",
]

_NATURAL_KEY = ["product_name"]
_HISTORY_ORDER = ["version_no", "product_id"]

# Violation conditions, aggregated per product; `before` is the previous row in history order.
_INTEGRITY_CHECKS = {
    "no_current": "count_if(is_current) = 0",
    "many_current": "count_if(is_current) > 1",
    "bad_numbering": "any(version_no - 1L != coalesce(before.version_no, 0))",
    "ends_before_start": "any(effective_end < effective_start)",
    "not_contiguous": "any(before IS NOT NULL AND NOT before.effective_end <=> effective_start)",
    "flag_mismatch": "any(is_current != (effective_end IS NULL))",
}


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each product, the one a merge would compare against."""
    current = get_current_versions(read_table(spark, data_dir, DIMENSION_TABLE))
    return current.selectExpr(
        "product_id", *ATTRIBUTE_COLUMNS, "effective_start", "version_no"
    )


def audit_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and failed SCD2 integrity check."""
    versions = _read_versions(spark, data_dir).select(
        "product_name", "product_id", *VERSION_COLUMNS
    )
    lag_columns = {"before": struct("version_no", "effective_end")}
    checks_sql = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in _INTEGRITY_CHECKS.items()
    )
    return (
        scan_groups(versions, _NATURAL_KEY, _HISTORY_ORDER, previous=lag_columns)
        .groupBy("product_name")
        .agg(expr(f"array({checks_sql}) AS problems"), count("*").alias("versions"))
        .selectExpr("product_name", "explode(problems) AS problem", "versions")
        .filter("problem IS NOT NULL")
    )


def version_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log with one row per attribute changed between consecutive versions."""
    versions = _read_versions(spark, data_dir).select(
        *_NATURAL_KEY,
        *_HISTORY_ORDER,
        "effective_start",
        strip_columns_to_array(ATTRIBUTE_COLUMNS).alias("texts"),
    )
    lag_columns = {"before": struct("product_id", "texts")}
    return (
        scan_groups(versions, _NATURAL_KEY, _HISTORY_ORDER, previous=lag_columns)
        .filter("before IS NOT NULL")
        .selectExpr("*", "posexplode(texts) AS (index, new_value)")
        .filter("new_value != before.texts[index]")
        .selectExpr(
            "product_id",
            f"array{ATTRIBUTE_COLUMNS}[index] AS attribute",
            "before.product_id AS previous_product_id",
            "nullif(before.texts[index], '') AS old_value",
            "nullif(new_value, '') AS new_value",
            "effective_start AS changed_at",
        )
    )


def compact_scrape_failure_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse versions caused only by a value going missing or reappearing, and renumber the rest.

    A version is retained if it is the product's first or if an attribute differs from its last
    known value. Every other version is merged into the preceding retained version.
    """
    known_values = transform(
        strip_columns_to_array(ATTRIBUTE_COLUMNS),
        lambda x: when(~x.isin("", NOT_FOUND), x),
    )
    versions = _read_versions(spark, data_dir).select(
        *_NATURAL_KEY, "product_id", *VERSION_COLUMNS, known_values.alias("known")
    )
    hot_keys = find_hot_keys(versions, _NATURAL_KEY)

    attribute_indexes = range(len(ATTRIBUTE_COLUMNS))
    lag_columns = {f"last_known_{i}": expr(f"known[{i}]") for i in attribute_indexes}
    lag_columns["previous_id"] = col("product_id")
    has_changed = " OR ".join(
        f"known[{i}] != last_known_{i}" for i in attribute_indexes
    )
    flagged = scan_groups(
        versions, _NATURAL_KEY, _HISTORY_ORDER, previous=lag_columns, hot=hot_keys
    ).selectExpr(
        *_NATURAL_KEY,
        "product_id",
        *VERSION_COLUMNS,
        f"if(previous_id IS NULL OR {has_changed}, 1, 0) AS is_real",
    )
    return (
        scan_groups(
            flagged,
            _NATURAL_KEY,
            _HISTORY_ORDER,
            running={"real_no": col("is_real")},
            hot=hot_keys,
        )
        .groupBy("product_name", "real_no")
        .agg(
            expr("min(struct(version_no, product_id, effective_start)) AS first"),
            expr(
                "max(struct(version_no, product_id, effective_end, is_current)) AS last"
            ),
            expr("count(*) - 1 AS folded_versions"),
        )
        .selectExpr(
            "first.product_id",
            "product_name",
            "int(real_no) AS version_no",
            "first.effective_start",
            "last.effective_end",
            "last.is_current",
            "folded_versions",
        )
    )


def version_at_crawl_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged listing to the version valid at its crawl time, with the price difference."""
    staged = read_table(spark, data_dir, STAGING_TABLE).select(
        "row_id",
        strip("product_name").alias("product_name"),
        "crawled_at",
        "sale_price_vnd",
    )
    versions = _read_versions(spark, data_dir).withColumnRenamed(
        "sale_price_vnd", "version_price"
    )
    join_keys = ["product_name", "crawled_at"]
    as_of = lookup_as_of(
        staged, versions, *join_keys, ["product_id", "version_no", "version_price"]
    )
    joined = salted_join(
        staged.distinct(), as_of, join_keys, "left", find_hot_keys(staged, join_keys)
    )
    return joined.selectExpr(
        "row_id",
        "product_id",
        "version_no",
        "sale_price_vnd - version_price AS price_difference",
    )


def monthly_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and price statistics per brand as of the start of each month."""
    versions = _read_versions(spark, data_dir)
    epsilon = "INTERVAL 1 MICROSECOND"
    monthly_versions = (
        versions.withColumn(
            "history_end", versions.agg(F.max("effective_start")).scalar()
        )
        .selectExpr(
            "*",
            "if(sale_price_vnd > 0, sale_price_vnd, NULL) AS price",
            f"add_months(trunc(date(effective_start - {epsilon}), 'month'), 1) AS first_month",
            f"trunc(date(least(effective_end - {epsilon}, history_end)), 'month') AS last_month",
        )
        .filter("first_month <= last_month")
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last_month, first_month)))) AS n",
        )
        .withColumn("snapshot_day", add_months("first_month", col("n")))
    )
    newest_first = [desc("effective_start"), desc("product_id")]
    return (
        first_per_key(monthly_versions, ["product_name", "snapshot_day"], newest_first)
        .groupBy("snapshot_day", "brand")
        .agg(
            expr("count(*) AS products"),
            expr("count(price) AS priced_products"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
            expr("try_divide(double(sum(price)), count(price)) AS avg_price"),
        )
    )


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    dimension = read_table(spark, data_dir, DIMENSION_TABLE)
    return dimension.withColumn("product_name", strip("product_name"))
