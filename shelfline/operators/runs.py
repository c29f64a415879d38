"""Run log queries that cover all batches and stages at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    isnull,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions.text import truncate_text, strip
from shelfline.operators.picks import top_per_key
from shelfline.schema import Stage

MAX_ERROR_LENGTH = 100
FILES_PER_BATCH = 2

# Warehouse dimensions copied to the data mart, in load order.
MART_SOURCES = ("dim_brand", "date_dims", "dim_product")

_COUNT_COLUMNS = ("records_inserted", "records_updated", "records_skipped")


def normalize_status(status: Column | str = "status") -> Column:
    """Strip and lowercase a status, since some loaders pad or capitalize it."""
    return lower(strip(status))


def filter_successful_runs(log_df: DataFrame) -> DataFrame:
    """Return the runs whose normalized status is ``success``."""
    return log_df.filter(normalize_status() == "success")


def filter_by_stage(log_df: DataFrame, stage: Stage) -> DataFrame:
    """Return the runs of the given load stage."""
    return log_df.filter(f"process_id = {stage:d}")


def get_latest_run(log_df: DataFrame, order_by: str) -> Row | None:
    """Return the latest run by ``order_by``, then ``etl_id``, with a ``succeeded`` flag."""
    succeeded = normalize_status().eqNullSafe("success").alias("succeeded")
    latest_df = log_df.orderBy(desc(order_by), desc("etl_id")).limit(1)
    return latest_df.select("etl_id", "batch_id", "process_id", succeeded).first()


def pair_run_events(events_df: DataFrame) -> DataFrame:
    """Return each run's earliest ``start`` and latest ``finish`` event. Supports streaming input."""
    start_sql = (
        "struct(event_time, event_id, batch_id, process_id, source_table, target_table)"
    )
    finish_sql = f"struct(event_time, event_id, status, error_message, {', '.join(_COUNT_COLUMNS)})"
    return (
        events_df.filter("event_type IN ('start', 'finish')")
        .groupBy("etl_id")
        .agg(
            expr(f"min(if(event_type = 'start', {start_sql}, NULL)) AS start"),
            expr(f"max(if(event_type = 'finish', {finish_sql}, NULL)) AS finish"),
        )
    )


def events_to_run_log(events_df: DataFrame) -> DataFrame:
    """Build one log row per started run, excluding successful mart runs that wrote no records."""
    stage_cases = " ".join(
        f"WHEN {stage:d} THEN '{stage.name.lower()}'" for stage in Stage
    )
    status = when(isnull("finish"), "started").otherwise(
        normalize_status("finish.status")
    )
    runs_df = (
        pair_run_events(events_df)
        .filter("start IS NOT NULL")
        .withColumns(
            {
                "status": status,
                "error_message": truncate_text(
                    "finish.error_message", MAX_ERROR_LENGTH
                ),
            }
        )
        .selectExpr(
            "etl_id",
            "start.batch_id",
            "start.process_id",
            f"CASE start.process_id {stage_cases} END AS stage",
            "start.source_table",
            "start.target_table",
            *(f"coalesce(finish.{column}, 0) AS {column}" for column in _COUNT_COLUMNS),
            "error_message",
            "status",
            "start.event_time AS start_time",
            "finish.event_time AS end_time",
        )
    )
    return runs_df.filter(
        f"""(process_id = {Stage.LOAD_DATAMARTS:d} AND status = 'success'
            AND records_inserted = 0 AND records_updated = 0) IS NOT TRUE"""
    )


def get_batch_files(
    log_df: DataFrame, stages: Sequence[Stage], limit: int = FILES_PER_BATCH
) -> DataFrame:
    """Return the ``file_name`` of the latest successful runs per batch and stage.

    This is the output file for a crawl and the input file for a load.
    """
    runs_df = filter_successful_runs(
        log_df.filter(col("process_id").isin([int(stage) for stage in stages]))
    )
    newest_first = [desc("start_time"), desc("etl_id")]
    return top_per_key(
        runs_df, ["batch_id", "process_id"], newest_first, limit
    ).selectExpr(
        "batch_id",
        "process_id",
        "place",
        "etl_id",
        f"if(process_id = {Stage.EXTRACT:d}, target_table, source_table) AS file_name",
    )


def compute_staleness(log_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Flag each stage after the first as stale if its upstream stage succeeded more recently."""
    with_success_end_df = log_df.withColumn(
        "success_end", when(normalize_status() == "success", col("end_time"))
    )
    last_success_df = with_success_end_df.groupBy(*group_by).agg(
        *(
            expr(f"max(if(process_id = {s:d}, success_end, NULL)) AS end_{s:d}")
            for s in Stage
        )
    )
    stage_structs = ", ".join(
        f"struct({s:d} AS process_id, end_{s - 1} AS upstream_end, end_{s:d} AS own_end)"
        for s in list(Stage)[1:]
    )
    return last_success_df.selectExpr(
        *group_by, f"inline(array({stage_structs}))"
    ).selectExpr(
        "*",
        "upstream_end IS NOT NULL AND (own_end IS NULL OR own_end < upstream_end) AS is_stale",
    )


def detect_changed_tables(
    log_df: DataFrame, tables: Sequence[str] = MART_SOURCES
) -> DataFrame:
    """Flag, per batch and table, whether the last successful warehouse load wrote any records."""
    is_successful_load = (col("process_id") == int(Stage.LOAD_DWH)) & (
        normalize_status() == "success"
    )
    records_written = zeroifnull("records_inserted") + zeroifnull("records_updated")
    load = struct("end_time", "etl_id", records_written.alias("written"))
    last_loads = [
        struct(
            lit(table).alias("target_table"),
            F.max(when(col("target_table") == table, col("load"))).alias("load"),
        )
        for table in tables
    ]
    return (
        log_df.withColumn("load", when(is_successful_load, load))
        .groupBy("batch_id")
        .agg(array(*last_loads).alias("tables"))
        .selectExpr("batch_id", "inline(tables)")
        .selectExpr(
            "batch_id",
            "target_table",
            "load.etl_id",
            "coalesce(load.written, 0) AS records_changed",
            "coalesce(load.written, 0) > 0 AS is_changed",
        )
    )
