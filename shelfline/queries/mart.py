"""Data mart reports and reconciliation against the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from shelfline.operators.mart import (
    PRODUCT_COLUMNS,
    changed_products,
    get_high_water_mark,
    build_star_view,
    with_brand_name,
)
from shelfline.operators.sequences import number_rows
from shelfline.schema import DIMENSION_TABLE
from shelfline.sources.inputs import read_calendar
from shelfline.sources.versioned_table import read_recent_rows
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = [
    "extract_changed_products",
    "product_star_view",
    "reconcile_mart_with_warehouse",
    "report_os_distribution",
    "report_products_by_brand",
]


def product_star_view(
    spark: SparkSession, data_dir: str, *, current_only: bool = False
) -> DataFrame:
    """Join mart products to the brand and date dimensions to form the base view for reports."""
    warehouse = Warehouse.of(spark, data_dir)
    products = warehouse.read("mart_product")
    brands = warehouse.read("dim_brand")
    return build_star_view(products, brands, read_calendar(warehouse), current_only)


def report_products_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by descending mart product count, including expired versions."""
    key_counts = (
        read_table(spark, data_dir, "mart_product").groupBy("brand_key").count()
    )
    brand_counts = (
        with_brand_name(key_counts, read_table(spark, data_dir, "dim_brand"))
        .filter("brand_name IS NOT NULL")
        .groupBy("brand_name")
        .agg(F.sum("count").alias("products"))
    )
    ranked = number_rows(brand_counts, [desc("products"), "brand_name"], "place")
    return ranked.selectExpr("brand_name", "products", "int(place) AS place")


def report_os_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OS's share of mart products with a non-null OS, without normalizing names."""
    products = read_table(spark, data_dir, "mart_product").filter("os IS NOT NULL")
    counts = products.groupBy("os").agg(count("*").alias("products"))
    return counts.withColumn(
        "total", counts.agg(F.sum("products")).scalar()
    ).selectExpr(
        "os",
        "products",
        "CAST((2000 * products + total) div (2 * total) * 0.1 AS decimal(4,1)) AS percent",
    )


def extract_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions added or expired since the last mart load, in the mart schema."""
    warehouse = Warehouse.of(spark, data_dir)
    high_water_mark = get_high_water_mark(warehouse.read("mart_product"))
    versions = read_recent_rows(warehouse, DIMENSION_TABLE, high_water_mark)
    return changed_products(versions, warehouse.read("dim_brand"), high_water_mark)


def reconcile_mart_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that are missing from the mart or the warehouse, or differ between them."""
    column_mapping = {
        k: v for k, v in PRODUCT_COLUMNS.items() if k not in ("product_id", "brand_key")
    }
    expected = read_table(spark, data_dir, DIMENSION_TABLE).selectExpr(
        "product_id",
        f"struct({', '.join(f'{v} AS {k}' for k, v in column_mapping.items())}) AS expected",
    )
    actual = read_table(spark, data_dir, "mart_product").selectExpr(
        "product_id", f"struct({', '.join(column_mapping)}) AS actual"
    )
    comparisons_sql = ", ".join(
        f"if(expected.{c} <=> actual.{c}, NULL, '{c}')" for c in column_mapping
    )
    differing_columns_sql = f"array_compact(array({comparisons_sql}))"
    return (
        expected.join(actual, "product_id", "full")
        .filter("expected IS DISTINCT FROM actual")
        .selectExpr(
            "product_id",
            """CASE WHEN actual IS NULL THEN 'missing_in_mart'
                    WHEN expected IS NULL THEN 'missing_in_warehouse'
                    ELSE 'different' END AS finding""",
            f"if(finding = 'different', {differing_columns_sql}, array()) AS differing_columns",
        )
    )
