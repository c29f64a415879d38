"""Stage 4: jobs that maintain the product dimension."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfline.functions.dates import (
    to_local_date,
    timestamp_ntz_literal,
    parse_crawl_date,
    normalize_date_key,
)
from shelfline.operators.calendar import lookup_date_key
from shelfline.operators.counting import observe_counts
from shelfline.operators.mart import filter_changed_since
from shelfline.operators.records import parse_files
from shelfline.operators.runs import get_latest_run
from shelfline.operators.sequences import get_max_key
from shelfline.operators.sightings import filter_by_crawl_days
from shelfline.operators.versions import (
    CHANGE_TYPES,
    DEFAULT_RUN_TIME,
    DIMENSION_COLUMNS,
    HISTORY_COLUMNS,
    apply_changes,
    backfill_history,
    classify_changes,
    compare_daily_snapshots,
    build_snapshot,
    find_new_products,
    with_version_columns,
)
from shelfline.plans.landing import report_file_outcomes
from shelfline.plans.staging import load_staging_table
from shelfline.plans.steps import cached, run_concurrently
from shelfline.schema import (
    DIMENSION_TABLE,
    LANDING_NAME_IN_LOG,
    LANDING_TABLE,
    REPLAY_NAME_IN_LOG,
    STAGING_TABLE,
    VERSION_COLUMNS,
    Stage,
)
from shelfline.sources.crawl_folder import JSON_FILES_GLOB
from shelfline.sources.inputs import crawl_files, open_dimension_table, read_calendar
from shelfline.sources.landing_table import LandingTable
from shelfline.sources.loads import FULL
from shelfline.sources.run_log import RunLog
from shelfline.sources.scratch import materialize
from shelfline.sources.versioned_table import VersionedTable, read_recent_rows
from shelfline.sources.warehouse import Warehouse

__all__ = [
    "backfill_product_history",
    "daily_change_feed",
    "load_insert_only_dimension",
    "load_versioned_dimension",
    "merge_product_versions",
    "sync_date_keys",
]

logger = logging.getLogger(__name__)


def merge_product_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime | str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the latest staged row for each product into the SCD Type 2 dimension.

    When a product changes, its current version is expired and a new one is inserted. Rows without
    a crawl time take effect at ``run_time``. Late-arriving changes (older than the current version)
    are written to ``late_product_changes``. Returns the full dimension after the merge.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    dimension = merge(
        RunLog(warehouse), warehouse.read(STAGING_TABLE), run_time=run_time
    )
    return dimension.drop("crawled_at", "date_key")


def daily_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | str | None = None,
) -> DataFrame:
    """Merge a single staged crawl day and return the versions inserted or expired since that day.

    ``day`` defaults to the latest staged day. Any backlog of earlier days is merged first so that
    its changes are not attributed to ``day``. Rows without a crawl time stay in staging, unmerged.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog(warehouse)
    staged = warehouse.read(STAGING_TABLE)
    min_day, max_day = staged.agg(
        to_local_date(F.min("crawled_at")), to_local_date(F.max("crawled_at"))
    ).first()
    if not (day := date.fromisoformat(str(day)) if day else max_day):
        return warehouse.read(DIMENSION_TABLE, missing_ok=True).limit(0)
    if min_day and min_day < day:
        merge(log, staged.filter(col("crawled_at") < timestamp_ntz_literal(str(day))))
    merge(log, filter_by_crawl_days(warehouse.read_by_day(STAGING_TABLE), [day]))
    return filter_changed_since(
        read_recent_rows(warehouse, DIMENSION_TABLE, str(day)), str(day)
    )


def load_versioned_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    crawl_date: str | None = None,
    stage_only: bool = False,
) -> DataFrame:
    """Load crawl files through landing and staging into the SCD Type 2 dimension in one batch.

    Each record's crawl time is its file's modification time, unless ``crawl_date`` overrides it for
    all records. With ``stage_only``, the dimension is not modified and the result previews the
    changes a load would make.
    """
    validate_crawl_date(spark, crawl_date)
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog(warehouse)

    with log.run(
        Stage.LOAD_STAGING, str(crawl_dir or "crawl_files"), LANDING_NAME_IN_LOG
    ) as run:
        files = crawl_files(warehouse, crawl_dir, JSON_FILES_GLOB)
        with cached(parse_files(files, unwrap=True)) as parsed:
            outcomes = LandingTable(warehouse).land(parsed, FULL, crawl_date=crawl_date)
        run.inserted = report_file_outcomes(
            warehouse, "load_versioned_dimension", outcomes
        )

    load_order = ("file_name", "position")
    staged = load_staging_table(
        log, warehouse.read_as_stored(LANDING_TABLE), keep=load_order
    )
    if stage_only:
        return compare_daily_snapshots(
            staged, open_dimension_table(warehouse).open_rows(), load_order
        )
    return merge(log, staged, load_order)


def load_insert_only_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_date: str | None = None,
    stage_only: bool = False,
) -> DataFrame:
    """Stage the landing table and append the products that do not yet exist in the dimension.

    Existing rows are never updated. The load is skipped if the latest landing run did not succeed.
    ``crawl_date`` overrides the crawl date of every row. Returns the full dimension after the load,
    with ``is_new`` flagging the inserted rows.
    """
    validate_crawl_date(spark, crawl_date)
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog.after(warehouse, Stage.LOAD_STAGING)
    is_landing = col("target_table").isin(LANDING_NAME_IN_LOG, REPLAY_NAME_IN_LOG)
    last_landing_run = get_latest_run(log.all_runs().filter(is_landing), "etl_id")
    if last_landing_run and not last_landing_run.succeeded:
        logger.warning(
            "not loading: landing run %s did not succeed", last_landing_run.etl_id
        )
        return _read_existing_products(warehouse)

    landed = warehouse.read(LANDING_TABLE)
    if crawl_date:
        landed = landed.withColumn("crawl_date", lit(crawl_date))
    staged = load_staging_table(log, landed)
    return (
        _read_existing_products(warehouse)
        if stage_only
        else append_new_products(log, staged)
    )


def sync_date_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    then_merge: bool = False,
) -> DataFrame:
    """Rewrite the staging table with date keys looked up in the calendar by crawl day.

    Returns each row's old and new key. With ``then_merge``, also runs the dimension merge.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = warehouse.read_as_stored(STAGING_TABLE)
    normalized = staged.withColumn("old_date_key", normalize_date_key("date_key"))
    synced = lookup_date_key(normalized, read_calendar(warehouse))

    output = synced.withColumn("date_key", col("date_key").cast("string")).drop(
        "old_date_key"
    )
    rows, counts = observe_counts(output, unmatched_rows="date_key IS NULL")
    write_table = (
        warehouse.replace_by_day
        if warehouse.is_by_day(STAGING_TABLE)
        else warehouse.replace
    )
    rewritten = write_table(STAGING_TABLE, rows)
    warehouse.report("sync_date_keys", **counts.get)
    _warn_of_unmatched_days(counts.get["unmatched_rows"])
    if then_merge:
        merge(RunLog(warehouse), rewritten)
    return synced.select("row_id", "crawled_at", "old_date_key", "date_key")


def backfill_product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension from all staged days at once, as if they had been loaded in order."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return rebuild(RunLog(warehouse), warehouse.read(STAGING_TABLE)).select(
        *HISTORY_COLUMNS
    )


def validate_crawl_date(spark: SparkSession, crawl_date: str | None) -> None:
    """Raise ``ValueError`` if staging cannot parse ``crawl_date``, to fail before any write."""
    if crawl_date is not None:
        if not spark.range(1).select(parse_crawl_date(lit(crawl_date))).first()[0]:
            raise ValueError(f"unreadable crawl date {crawl_date!r}")


def append_new_products(log: RunLog, staged: DataFrame) -> DataFrame:
    """Append new staged products in one logged run; return all products with an ``is_new`` flag."""
    warehouse = log.warehouse
    with log.run(Stage.LOAD_DWH, STAGING_TABLE, DIMENSION_TABLE) as run:
        existing = _read_existing_products(warehouse)
        new_products = lookup_date_key(
            find_new_products(staged, existing), read_calendar(warehouse)
        )
        initial_versions = with_version_columns(
            new_products.selectExpr(*DIMENSION_COLUMNS)
        )
        run.inserted, matched_count = new_products.agg(
            count("*"), count("date_key")
        ).first()
        if run.inserted or not warehouse.owns(DIMENSION_TABLE):
            open_dimension_table(warehouse).append(initial_versions)
        _warn_of_unmatched_days(run.inserted - matched_count)
    return existing.union(new_products.selectExpr(*DIMENSION_COLUMNS, "true AS is_new"))


def merge(
    log: RunLog,
    staged: DataFrame,
    tiebreak: Sequence[str] = ("row_id",),
    run_time: datetime | str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge staged rows into the dimension in one logged run, writing once if anything changed.

    Staged rows are aligned with the dimension's buckets, so the dimension is never shuffled.
    """
    warehouse = log.warehouse
    with log.run(Stage.LOAD_DWH, STAGING_TABLE, DIMENSION_TABLE) as run:
        table = open_dimension_table(warehouse)
        snapshot = lookup_date_key(
            build_snapshot(staged, tiebreak), read_calendar(warehouse)
        )
        classified, observation = observe_counts(
            classify_changes(table.aligned(snapshot), table.open_rows(), run_time),
            unmatched="date_key IS NULL",
            **{
                change_type: f"change_type = '{change_type}'"
                for change_type in CHANGE_TYPES
            },
        )
        changes = materialize(classified.filter("change_type != 'unchanged'"))
        counts = observation.get
        run.inserted, run.updated = counts["new"] + counts["changed"], counts["changed"]
        run.skipped = counts["unchanged"] + counts["late"]

        def write_dimension() -> DataFrame:
            if not run.inserted:
                return (
                    table.rows
                    if warehouse.owns(DIMENSION_TABLE)
                    else table.replace(table.rows)
                )
            buckets = table.buckets_of(changes.filter("next_version_no IS NOT NULL"))
            max_product_id = get_max_key(table.rows, "product_id")
            rows = apply_changes(
                table.open_rows(buckets), changes, max_product_id, table.aligned
            )
            table.replace_open_rows(rows, buckets)
            return warehouse.read(DIMENSION_TABLE)

        def write_late_changes() -> None:
            warehouse.replace(
                "late_product_changes", changes.filter("change_type = 'late'")
            )

        merged, _ = run_concurrently(
            warehouse.spark, write_dimension, write_late_changes
        )
        _warn_of_unmatched_days(counts["unmatched"])
        warehouse.report(
            "merge_product_versions",
            inserted=run.inserted,
            expired=run.updated,
            unchanged=counts["unchanged"],
            late=counts["late"],
        )
    return merged.selectExpr(*DIMENSION_COLUMNS, *VERSION_COLUMNS)


def rebuild(log: RunLog, staged: DataFrame) -> DataFrame:
    """Overwrite the dimension with the version history of the staged rows in one logged run."""
    warehouse = log.warehouse
    with log.run(Stage.LOAD_DWH, STAGING_TABLE, DIMENSION_TABLE) as run:
        history = lookup_date_key(backfill_history(staged), read_calendar(warehouse))
        rows = history.selectExpr(*DIMENSION_COLUMNS, *VERSION_COLUMNS, "row_id")
        dimension = VersionedTable(warehouse, DIMENSION_TABLE).replace(rows)
        run.inserted = dimension.count()
    return dimension


def _read_existing_products(warehouse: Warehouse) -> DataFrame:
    dimension = warehouse.read(DIMENSION_TABLE, missing_ok=True)
    return dimension.selectExpr(*DIMENSION_COLUMNS, "false AS is_new")


def _warn_of_unmatched_days(unmatched_count: int) -> None:
    if unmatched_count:
        logger.warning(
            "%d rows have no date key: the calendar lacks their crawl day",
            unmatched_count,
        )
