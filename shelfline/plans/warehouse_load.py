"""Stage 4: load the warehouse dimensions and history tables."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfline.functions.dates import to_local_date
from shelfline.operators.calendar import LAST_DAY, build_calendar
from shelfline.operators.counting import observe_counts
from shelfline.operators.lookups import LOOKUP_COLUMNS, find_new_members
from shelfline.operators.runs import events_to_run_log, get_latest_run, filter_by_stage
from shelfline.operators.schemas import union_sources
from shelfline.operators.sequences import get_max_key
from shelfline.operators.sightings import (
    filter_by_crawl_days,
    compute_daily_price_ranges,
)
from shelfline.plans.dimension import merge
from shelfline.plans.steps import failure_contained, run_concurrently
from shelfline.schema import CALENDAR_TABLE, DIMENSION_TABLE, STAGING_TABLE, Stage
from shelfline.sources.csv_files import load_csv, read_csv, write_csv
from shelfline.sources.inputs import get_calendar_through
from shelfline.sources.run_log import RunLog
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse

__all__ = [
    "daily_price_history",
    "extend_date_dimension",
    "extend_lookup_dimensions",
    "fold_run_events",
    "load_warehouse_dimensions",
]

logger = logging.getLogger(__name__)


def load_warehouse_dimensions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: str | None = None,
    last_day: date | str = LAST_DAY,
) -> DataFrame:
    """Load the date, brand, category, source and product dimensions from staging.

    Nothing is loaded unless the batch's transform succeeded; ``batch_id`` defaults to the batch of
    the latest transform. The calendar is extended to ``last_day``. A dimension that fails to load
    is left unchanged and does not block the others. Returns the run log entry for each dimension.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    transform_runs = filter_by_stage(RunLog(warehouse).all_runs(), Stage.TRANSFORM)
    if batch_id is not None:
        transform_runs = transform_runs.filter(col("batch_id") == batch_id)
    latest_transform = get_latest_run(transform_runs, "start_time")

    log = RunLog(warehouse, latest_transform and latest_transform.batch_id)
    if latest_transform and latest_transform.succeeded:
        load_dimensions(log, warehouse.read(STAGING_TABLE), merge, last_day)
    else:
        logger.warning(
            "not loading: the batch's newest transform is missing or did not succeed"
        )
    columns = (
        "target_table",
        "batch_id",
        "status",
        "records_inserted",
        "records_updated",
    )
    return log.own_runs().selectExpr(*columns)


def extend_lookup_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new staged brands, categories and sources into their dimensions.

    Existing surrogate keys never change. Returns the union of the three dimensions, with
    ``is_new`` flagging the inserted rows.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog(warehouse)
    staged = warehouse.read(STAGING_TABLE)
    load_steps = (
        partial(_load_lookup, log, staged, column) for column in LOOKUP_COLUMNS
    )
    return union_sources(*run_concurrently(spark, *load_steps))


def extend_date_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_day: date | str | None = None,
) -> DataFrame:
    """Rebuild the date dimension through the end of the latest staged year, via a CSV export.

    ``last_day`` overrides the end date, so that one mistyped year cannot add centuries of rows.
    Existing days keep their keys and the calendar never shrinks. The mart's copy is also replaced,
    since no batch propagates this change to the mart. Returns each day with its staged row count.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    by_day = warehouse.read(STAGING_TABLE).groupBy(
        to_local_date("crawled_at").alias("full_date")
    )
    daily_counts = materialize(by_day.agg(count("*").alias("staged_rows")))
    if last_day is None:
        end = get_max_key(daily_counts.selectExpr("year(full_date) AS year"), "year")
    else:
        end = date.fromisoformat(str(last_day))

    calendar = get_calendar_through(warehouse, end)
    with warehouse.output("calendar_csv").new_load() as csv_dir:
        write_csv(calendar, csv_dir)
    days = load_csv(
        warehouse, read_csv(spark, csv_dir, calendar.schema), CALENDAR_TABLE, "date_sk"
    )
    warehouse.replace("mart_date", days)
    with_counts = days.join(daily_counts, "full_date", "left").fillna(0, "staged_rows")
    return with_counts.selectExpr(*days.columns, "staged_rows")


def daily_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: Sequence[date | str] = (),
) -> DataFrame:
    """Store each product's closing, minimum and maximum price per retailer and day.

    Loads the given ``days``, or every staged day by default. Reloading a day overwrites only that
    day's partition. Returns the full ``price_history`` table.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    days = [date.fromisoformat(str(day)) for day in days]
    staged = warehouse.read_by_day(STAGING_TABLE)
    prices = compute_daily_price_ranges(
        filter_by_crawl_days(staged, days) if days else staged
    )
    warehouse.replace_days("price_history", prices, emptied=days)
    return warehouse.read("price_history")


def fold_run_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the start and finish events in ``etl_events`` into one ``etl_runs`` row per run."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.replace(
        "etl_runs", events_to_run_log(warehouse.read("etl_events"))
    )


def load_dimensions(
    log: RunLog,
    staged: DataFrame,
    load_products: Callable,
    last_day: date | str = LAST_DAY,
) -> bool:
    """Load each of the five dimensions in its own logged run; return whether all succeeded."""

    def try_load(table: str, load_fn: Callable, *args) -> bool:
        with failure_contained(table):
            load_fn(log, *args)
            return True
        return False

    def load_calendar_then_products() -> bool:
        calendar_ok = try_load(
            CALENDAR_TABLE, _load_calendar, date.fromisoformat(str(last_day))
        )
        return try_load(DIMENSION_TABLE, load_products, staged) and calendar_ok

    lookup_steps = (
        partial(try_load, f"dim_{c}", _load_lookup, staged, c) for c in LOOKUP_COLUMNS
    )
    return all(
        run_concurrently(
            log.warehouse.spark, load_calendar_then_products, *lookup_steps
        )
    )


def _load_lookup(log: RunLog, staged: DataFrame, column: str) -> DataFrame:
    table = f"dim_{column}"
    with log.run(Stage.LOAD_DWH, STAGING_TABLE, table) as run:
        existing = log.warehouse.read(table, missing_ok=True)
        new_members, observation = observe_counts(
            find_new_members(existing, staged, column)
        )
        inserted = log.warehouse.append(table, new_members)
        run.inserted = observation.get["rows"]
    members = existing.selectExpr("*", "false").union(inserted.selectExpr("*", "true"))
    renamed = members.toDF("member_key", "member_name", "is_new")
    return renamed.selectExpr(f"'{table}' AS dimension", "*")


def _load_calendar(log: RunLog, last_day: date) -> None:
    warehouse = log.warehouse
    with log.run(Stage.LOAD_DWH, CALENDAR_TABLE, CALENDAR_TABLE) as run:
        days = build_calendar(warehouse.spark, last=last_day)
        if warehouse.exists(CALENDAR_TABLE):
            days = days.join(warehouse.read(CALENDAR_TABLE), "date_sk", "left_anti")
        new_days, observation = observe_counts(days)
        warehouse.append(CALENDAR_TABLE, new_days)
        run.inserted = observation.get["rows"]
