"""Stage 5: jobs that keep the reporting mart in sync with the warehouse."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnotnull, lit

from shelfline.operators.counting import observe_counts
from shelfline.operators.mart import (
    changed_products,
    get_high_water_mark,
    keep_last_per_key,
    project_to_mart,
    upsert,
    with_upsert_action,
    with_brand_name,
)
from shelfline.operators.runs import detect_changed_tables, filter_successful_runs
from shelfline.plans.dimension import rebuild
from shelfline.plans.staging import load_staging_table
from shelfline.plans.steps import failure_contained, run_concurrently
from shelfline.plans.warehouse_load import load_dimensions
from shelfline.schema import (
    CALENDAR_TABLE,
    DIMENSION_TABLE,
    LANDING_TABLE,
    MART_TABLE,
    Stage,
)
from shelfline.sources.inputs import read_calendar
from shelfline.sources.run_log import Run, RunLog
from shelfline.sources.versioned_table import VersionedTable, read_recent_rows
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = ["listings_to_brand_report", "refresh_product_mart"]

logger = logging.getLogger(__name__)

# Maps each warehouse dimension to its (mart table, merge key), in load order.
_MART_TABLES = {
    "dim_brand": ("mart_brand", "brand_key"),
    CALENDAR_TABLE: ("mart_date", "date_sk"),
    DIMENSION_TABLE: (MART_TABLE, "product_id"),
}


def refresh_product_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: str | None = None,
    all_versions: bool = False,
) -> DataFrame:
    """Upsert the brands, dates and products changed by the latest warehouse load into the mart.

    The refresh is skipped if the mart is up to date, unless a ``batch_id`` is given. A table that
    fails to load is left unchanged and does not block the others. Returns the mart's products, each
    with the ``action`` applied to it.

    Only versions crawled or expired since the mart's high-water mark are extracted. Set
    ``all_versions`` after backfilling older crawls.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    runs = RunLog(warehouse).all_runs()
    products = warehouse.read(MART_TABLE, missing_ok=True)
    refreshed = {DIMENSION_TABLE: products.withColumn("action", lit("kept"))}
    batch_id = batch_id or _find_pending_mart_batch(runs)
    if batch_id is None:
        logger.info("the mart is already fresh")
        return refreshed[DIMENSION_TABLE]

    def extract_products() -> DataFrame:
        cutoff = None if all_versions else get_high_water_mark(products)
        versions = read_recent_rows(warehouse, DIMENSION_TABLE, cutoff)
        return changed_products(versions, warehouse.read("dim_brand"), cutoff)

    extractors = {
        "dim_brand": lambda: warehouse.read("dim_brand"),
        CALENDAR_TABLE: lambda: read_calendar(warehouse),
        DIMENSION_TABLE: extract_products,
    }
    log = RunLog(warehouse, batch_id)
    for dimension in _get_changed_dimensions(runs, batch_id):
        with failure_contained(dimension):
            refreshed[dimension] = _upsert_table(log, dimension, extractors[dimension])
    return refreshed[DIMENSION_TABLE]


def listings_to_brand_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed listings through staging, warehouse and mart, and count products per brand.

    The dimension and the mart are fully rebuilt, so reruns produce the same report. All stages are
    logged under one batch id, and each runs only if the previous one succeeded.
    """
    warehouse = Warehouse(spark, None, out_dir)
    log = RunLog(warehouse)
    staged = load_staging_table(log, read_table(spark, data_dir, LANDING_TABLE))
    if not load_dimensions(log, staged, rebuild):
        raise RuntimeError(
            f"the warehouse load of {log.batch_id} failed; see the run log"
        )

    brands = warehouse.read("dim_brand")
    versions = project_to_mart(warehouse.read(DIMENSION_TABLE), brands)
    mart_brands, _, mart_products = run_concurrently(
        spark,
        lambda: _copy_table(log, "dim_brand", brands),
        lambda: _copy_table(log, CALENDAR_TABLE, warehouse.read(CALENDAR_TABLE)),
        lambda: _copy_table(log, DIMENSION_TABLE, versions),
    )
    return (
        with_brand_name(mart_products, mart_brands)
        .groupBy("brand_name")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(expired_dt IS NULL) AS current_products"),
        )
    )


def _find_pending_mart_batch(runs: DataFrame) -> str | None:
    """Return the latest warehouse load's batch id if it ended strictly after every mart load."""
    is_dwh_or_mart = col("process_id").isin(
        int(Stage.LOAD_DWH), int(Stage.LOAD_DATAMARTS)
    )
    completed_runs = filter_successful_runs(
        runs.filter(is_dwh_or_mart & isnotnull("end_time"))
    )
    latest_run = completed_runs.orderBy(
        *map(desc, ("end_time", "process_id", "etl_id"))
    ).limit(1)
    run = latest_run.select("process_id", "batch_id").first()
    return run.batch_id if run and run.process_id == Stage.LOAD_DWH else None


def _get_changed_dimensions(runs: DataFrame, batch_id: str) -> Sequence[str]:
    tables = detect_changed_tables(
        runs.filter(col("batch_id") == batch_id), list(_MART_TABLES)
    )
    changed_tables = {row.target_table for row in tables.filter("is_changed").collect()}
    return [dimension for dimension in _MART_TABLES if dimension in changed_tables]


def _upsert_table(
    log: RunLog, dimension: str, extract: Callable[[], DataFrame]
) -> DataFrame:
    """Upsert one mart table and return it with an ``action`` column, which is not persisted."""
    warehouse, (table, merge_key) = log.warehouse, _MART_TABLES[dimension]
    with log.run(Stage.LOAD_DATAMARTS, dimension, table) as run:
        source = extract()
        if table == MART_TABLE:
            return _upsert_products(warehouse, source, run)
        target = warehouse.read(table) if warehouse.exists(table) else source.limit(0)
        upserted = upsert(target.select(source.columns), source, [merge_key])
        rows, counts = observe_counts(
            upserted, new="action = 'inserted'", old="action = 'updated'"
        )
        warehouse.replace(table, rows.drop("action"))
        run.inserted, run.updated = counts.get["new"], counts.get["old"]
    return upserted


def _upsert_products(warehouse: Warehouse, source: DataFrame, run: Run) -> DataFrame:
    """Upsert products, reusing one join on the mart's ids for the counts, write and result."""
    update = VersionedTable(warehouse, MART_TABLE).update(
        keep_last_per_key(source, ["product_id"])
    )
    run.inserted, run.updated = update.inserted, update.updated
    warehouse.take_over(MART_TABLE)
    return with_upsert_action(
        warehouse.read(MART_TABLE, missing_ok=True), update.changes
    )


def _copy_table(log: RunLog, dimension: str, source: DataFrame) -> DataFrame:
    table, _ = _MART_TABLES[dimension]
    with log.run(Stage.LOAD_DATAMARTS, dimension, table) as run:
        rows, counts = observe_counts(source)
        written = log.warehouse.replace(table, rows)
        run.inserted = counts.get["rows"]
    return written
