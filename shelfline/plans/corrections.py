"""Jobs that correct the stored dimension and mart together, writing only the changes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from shelfline.functions.dates import timestamp_ntz_literal
from shelfline.functions.tags import BRANDS, CATEGORIES
from shelfline.functions.text import quoted
from shelfline.operators.cleaning import add_brand_and_category
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.differences import KEYS_PER_RANGE, diff_tables
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.lookups import lookup_brand_key, find_new_members
from shelfline.operators.mart import project_to_mart, with_upsert_action
from shelfline.operators.repairs import find_versions_to_reopen
from shelfline.plans.steps import run_concurrently
from shelfline.schema import DIMENSION_TABLE, MART_TABLE
from shelfline.sources.inputs import open_dimension_table
from shelfline.sources.scratch import materialize
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse

__all__ = ["resync_product_mart", "retag_stored_products", "roll_back_product_loads"]


def retag_stored_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    brands: Mapping[str, str] = BRANDS,
    categories: Mapping[str, str] = CATEGORIES,
) -> DataFrame:
    """Reapply the current brand and category rules to every stored version and its mart row.

    ``brands`` and ``categories`` map keywords in the uppercased name to tags, in priority order.
    New brands are assigned keys first. No new versions are created, unchanged tables are not
    written, and the job is safe to rerun after a failure. Returns each version's tags and brand
    key, with ``is_retagged`` and ``mart_changed`` flags; the latter is null if it has no mart row.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    dimension = open_dimension_table(warehouse)
    mart = _open_mart_table(warehouse)
    with_old_tags = dimension.rows.withColumn("_old_tags", array("brand", "category"))
    retagged = add_brand_and_category(with_old_tags, brands, categories)
    is_retagged = col("_old_tags") != array("brand", "category")

    new_brands = find_new_members(
        warehouse.read("dim_brand", missing_ok=True), retagged, "brand"
    )
    if new_brand_count := new_brands.count():
        warehouse.append("dim_brand", new_brands)
    _add_missing_mart_brands(warehouse)
    tags = retagged.select(
        "product_id", "brand", "category", is_retagged.alias("is_retagged")
    )
    tags = lookup_brand_key(tags, warehouse.read("dim_brand", missing_ok=True))

    mart_tags = struct("brand_key", "category")
    joined = mart.rows.join(
        tags.select("product_id", mart_tags.alias("_due")), "product_id"
    )
    mart_updates = joined.filter(mart_tags != col("_due")).withColumns(
        {name: col("_due")[name] for name in ("brand_key", "category")}
    )
    dimension_result, mart_result = run_concurrently(
        spark,
        lambda: dimension.update(retagged.filter(is_retagged).drop("_old_tags")),
        lambda: mart.update(mart_updates.drop("_due")),
    )
    update_counts = {
        DIMENSION_TABLE: dimension_result.updated,
        MART_TABLE: mart_result.updated,
    }
    warehouse.report(
        "retag_stored_products", dim_brand=new_brand_count, **update_counts
    )

    comparison = tags.join(
        mart.rows.select("product_id", mart_tags.alias("was")), "product_id", "left"
    )
    mart_changed = (col("was") != mart_tags).alias("mart_changed")
    output_columns = ("product_id", "brand", "category", "brand_key", "is_retagged")
    return comparison.select(*output_columns, mart_changed)


def roll_back_product_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime | str = datetime(2025, 9, 1),
) -> DataFrame:
    """Delete versions starting at or after ``cutoff`` and reopen the versions they expired.

    The mart is updated first because the rollback is derived from the dimension, so a rerun can
    recover from a failure between the two writes. Returns the dimension's version columns after the
    rollback, with ``is_reopened``, ``in_mart`` and the mart's ``expired_dt``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    cutoff_ts = timestamp_ntz_literal(cutoff)
    dimension = open_dimension_table(warehouse)
    mart = _open_mart_table(warehouse)
    to_delete = dimension.rows.filter(col("effective_start") >= cutoff_ts)
    to_reopen = broadcast_if_within(
        *materialize_and_count(find_versions_to_reopen(dimension.rows, cutoff_ts))
    )

    def reopen(df: DataFrame, end_column: str) -> DataFrame:
        matched = df.join(to_reopen, "product_id", "left_semi")
        return matched.withColumn(end_column, lit(None).cast("timestamp_ntz"))

    mart_result = mart.update(
        reopen(mart.rows.filter("expired_dt IS NOT NULL"), "expired_dt"), to_delete
    )
    reopened = reopen(dimension.rows, "effective_end").withColumn(
        "is_current", lit(True)
    )
    dimension_result = dimension.update(reopened, to_delete)
    warehouse.report(
        "roll_back_product_loads",
        cutoff=cutoff,
        removed={
            DIMENSION_TABLE: dimension_result.removed,
            MART_TABLE: mart_result.removed,
        },
        reopened={
            DIMENSION_TABLE: dimension_result.updated,
            MART_TABLE: mart_result.updated,
        },
    )

    version_columns = ("version_no", "effective_start", "effective_end", "is_current")
    mart_df = warehouse.read(MART_TABLE, missing_ok=True)
    return (
        warehouse.read(DIMENSION_TABLE, missing_ok=True)
        .select("product_id", "product_name", *version_columns)
        .join(
            to_reopen.selectExpr("product_id", "true AS is_reopened"),
            "product_id",
            "left",
        )
        .join(
            mart_df.selectExpr("product_id", "true in_mart", "expired_dt"),
            "product_id",
            "left",
        )
        .fillna(False, ["is_reopened", "in_mart"])
    )


def resync_product_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    range_keys: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Reconcile the product mart with the dimension across its full history.

    An incremental refresh reads only recent versions and never deletes, so it misses changes from
    history repairs or splices. This job compares checksums over ranges of ``range_keys`` ids, then
    diffs rows only in mismatched ranges. Missing, stale and orphaned rows are fixed in one write,
    which is skipped if the mart is in sync. Mart-only columns keep their values. Returns the mart's
    products with the ``action`` applied to each; the report also counts deleted rows.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    expected = project_to_mart(
        warehouse.read(DIMENSION_TABLE), warehouse.read("dim_brand")
    )
    mart = _open_mart_table(warehouse)
    differences = materialize(
        diff_tables(expected, mart.rows, "product_id", range_keys)
    )
    mart_only_columns = [
        f"stored.{quoted(name)}"
        for name in mart.rows.columns
        if name not in expected.columns
    ]

    _add_missing_mart_brands(warehouse)
    upserts = differences.filter("wanted IS NOT NULL").select(
        "wanted.*", *mart_only_columns
    )
    changes, inserted, updated, removed = mart.update(
        upserts, differences.filter("wanted IS NULL")
    )
    warehouse.take_over(MART_TABLE)
    warehouse.report(
        "resync_product_mart", inserted=inserted, updated=updated, removed=removed
    )
    return with_upsert_action(warehouse.read(MART_TABLE, missing_ok=True), changes)


def _add_missing_mart_brands(warehouse: Warehouse) -> None:
    """Append brands missing from ``mart_brand``, since no incremental batch will include them."""
    if warehouse.exists("mart_brand"):
        brands = warehouse.read("dim_brand", missing_ok=True)
        missing_brands = brands.join(
            warehouse.read("mart_brand"), "brand_key", "left_anti"
        )
        if not missing_brands.isEmpty():
            warehouse.append("mart_brand", missing_brands)


def _open_mart_table(warehouse: Warehouse) -> VersionedTable:
    stored = warehouse.read_as_stored(MART_TABLE, missing_ok=True)
    return VersionedTable(warehouse, MART_TABLE, stored)
