"""SCD Type 1 product catalog: one row per product, overwritten by its latest staged row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from shelfline.operators.counting import observe_counts
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.mart import keep_last_per_key
from shelfline.operators.sightings import filter_named
from shelfline.operators.versions import get_current_versions
from shelfline.schema import (
    ATTRIBUTE_COLUMNS,
    BUCKET_KEY,
    CATALOG_TABLE,
    DIMENSION_TABLE,
    STAGING_TABLE,
    Stage,
)
from shelfline.sources.run_log import RunLog
from shelfline.sources.scratch import materialize
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse

__all__ = ["upsert_product_catalog"]

_CATALOG_COLUMNS = (*ATTRIBUTE_COLUMNS, "crawled_at")


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged rows into ``product_catalog``, keeping the last loaded row per product name.

    The first run seeds the catalog from the dimension's current versions, bucketed by name. Later
    runs never shuffle the catalog and rewrite only the buckets of the staged names. Returns the
    catalog with each product's last staged ``row_id`` and this run's insert and update counts, none
    of which are persisted.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    with RunLog(warehouse).run(Stage.LOAD_DWH, STAGING_TABLE, CATALOG_TABLE) as run:
        table = _open_catalog_table(warehouse)
        matched, observation = observe_counts(
            _matched(warehouse.read(STAGING_TABLE), table),
            sum_of="records_updated",
            inserted="records_inserted = 1",
        )
        changes = materialize(matched)
        totals = observation.get
        if totals["rows"] or not warehouse.owns(CATALOG_TABLE):
            buckets = table.buckets_of(changes)
            upserts = table.aligned(changes.select(*_CATALOG_COLUMNS))
            table.replace_open_rows(
                _untouched(table, buckets, changes).union(upserts), buckets
            )
        run.inserted, run.updated = totals["inserted"], totals["records_updated"]
    count_columns = ["records_inserted", "records_updated"]
    upsert_stats = broadcast_if_within(
        changes.select("product_name", "row_id", *count_columns), totals["rows"]
    )
    catalog = warehouse.read(CATALOG_TABLE).join(upsert_stats, "product_name", "left")
    return catalog.fillna(0, count_columns).select(
        *_CATALOG_COLUMNS, "row_id", *count_columns
    )


def _open_catalog_table(warehouse: Warehouse) -> VersionedTable:
    if warehouse.exists(CATALOG_TABLE):
        return VersionedTable(warehouse, CATALOG_TABLE)
    current_versions = get_current_versions(
        warehouse.read(DIMENSION_TABLE, missing_ok=True)
    )
    return VersionedTable(
        warehouse, CATALOG_TABLE, current_versions.select(*_CATALOG_COLUMNS)
    )


def _matched(staged: DataFrame, table: VersionedTable) -> DataFrame:
    """Return the last staged row for each product name, with its insert and update counts."""
    rows = filter_named(staged).select(*_CATALOG_COLUMNS, "row_id")
    row_counts = rows.groupBy("product_name").agg(
        count_distinct("row_id").alias("applied")
    )
    latest_rows = keep_last_per_key(rows, ["product_name"], ["row_id"]).join(
        row_counts, "product_name"
    )
    existing_keys = table.open_rows().select(BUCKET_KEY)
    matched = table.aligned(latest_rows).join(
        existing_keys, col("product_name") == col(BUCKET_KEY), "left"
    )
    return matched.selectExpr(
        *rows.columns,
        f"bigint({BUCKET_KEY} IS NULL) AS records_inserted",
        "applied - records_inserted AS records_updated",
    )


def _untouched(
    table: VersionedTable, buckets: set[str] | None, changes: DataFrame
) -> DataFrame:
    """Return the catalog rows in ``buckets`` that have no matching row in ``changes``."""
    changed_keys = table.aligned(changes.select("product_name")).toDF(BUCKET_KEY)
    return (
        table.open_rows(buckets)
        .join(changed_keys, BUCKET_KEY, "left_anti")
        .select(*_CATALOG_COLUMNS)
    )
