"""Run log queries for stage readiness, reruns and pipeline health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, isnull, when

from shelfline.functions.dates import to_local_date, seconds_between
from shelfline.operators.graphs import find_shortest_paths
from shelfline.operators.picks import latest_per_key
from shelfline.operators.quantiles import percentile_agg, add_cumulative_counts
from shelfline.operators.runs import (
    get_batch_files,
    detect_changed_tables,
    normalize_status,
    compute_staleness,
    filter_successful_runs,
)
from shelfline.operators.schemas import union_sources
from shelfline.operators.sequences import scan_groups
from shelfline.operators.skew import salted_join
from shelfline.schema import Stage
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse, read_table

__all__ = [
    "batch_lead_times",
    "batch_replay_files",
    "batch_table_lineage",
    "changed_warehouse_tables",
    "daily_run_health",
    "latest_run_status",
    "latest_successful_runs",
    "stale_stages",
]


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the latest run for each target table, process and transform batch."""
    scopes_sql = f"""stack(3,
        'target', target_table, NULL,
        'process', string(process_id), start_time,
        'batch', if(process_id = {Stage.TRANSFORM:d}, batch_id, NULL), start_time
    ) AS (scope, subject, newness)"""
    runs = (
        _read_run_log(spark, data_dir)
        .selectExpr("*", scopes_sql)
        .filter("subject IS NOT NULL")
    )
    latest_runs = latest_per_key(
        runs, ["scope", "subject"], "newness", [desc("etl_id")]
    )
    return latest_runs.withColumn("status", normalize_status()).selectExpr(
        "scope",
        "subject",
        "etl_id",
        "batch_id",
        "start_time",
        "status",
        "status <=> 'success' AS succeeded",
    )


def latest_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's latest successful run by start and by end time, ignoring later failures."""
    orderings_sql = "stack(2, 'start_time', start_time, 'end_time', end_time) AS (ordered_by, newness)"
    runs = (
        filter_successful_runs(_read_run_log(spark, data_dir))
        .selectExpr("*", orderings_sql)
        .filter("newness IS NOT NULL")
    )
    latest_runs = latest_per_key(
        runs, ["process_id", "ordered_by"], "newness", [desc("etl_id")]
    )
    return latest_runs.selectExpr(
        "process_id",
        "ordered_by",
        "etl_id",
        "batch_id",
        "records_inserted",
        "records_updated",
        "start_time",
        "end_time",
    )


def batch_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's two latest crawled and loaded files, and whether they exist for replay."""
    archived_files = read_table(spark, data_dir, "crawl_files").selectExpr(
        "file_name", "true AS found"
    )
    batch_files = get_batch_files(
        _read_run_log(spark, data_dir), [Stage.EXTRACT, Stage.LOAD_STAGING]
    )
    return salted_join(batch_files, archived_files, ["file_name"], "left").selectExpr(
        "batch_id",
        "process_id",
        "place",
        "etl_id",
        "file_name",
        "found IS TRUE AS file_exists",
    )


def stale_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stages need a rerun, per batch and for the whole log (null ``batch_id``)."""
    runs = _read_run_log(spark, data_dir)
    return union_sources(compute_staleness(runs, ["batch_id"]), compute_staleness(runs))


def changed_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which warehouse dimensions changed in each batch and need copying to the mart."""
    return detect_changed_tables(_read_run_log(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes, records written and exact duration percentiles per stage and day."""
    runs = _read_run_log(spark, data_dir).withColumn("status", normalize_status())
    has_valid_duration = expr("status = 'success' AND end_time >= start_time")
    records_written_sql = "coalesce(records_inserted, 0) + coalesce(records_updated, 0)"
    duration_counts = runs.groupBy(
        "process_id",
        to_local_date("start_time").alias("run_day"),
        when(has_valid_duration, seconds_between("start_time", "end_time")).alias(
            "seconds"
        ),
    ).agg(
        expr("count(*) AS runs"),
        expr("count_if(status = 'success') AS succeeded"),
        expr("count_if(status = 'failed') AS failed"),
        expr(
            f"sum(if(status = 'success', {records_written_sql}, 0)) AS records_written"
        ),
        count_if(has_valid_duration).alias("count"),
    )
    group_keys = ["process_id", "run_day"]
    return (
        add_cumulative_counts(duration_counts, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("runs", "succeeded", "failed")),
            expr("sum(runs - succeeded - failed) AS unfinished"),
            F.sum("records_written").alias("records_written"),
            percentile_agg("seconds", 50).alias("median_seconds"),
            percentile_agg("seconds", 95).alias("p95_seconds"),
        )
    )


def batch_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's restart stage, retry count and lead time from crawl to mart."""
    runs = scan_groups(
        _read_run_log(spark, data_dir)
        .withColumn("status", normalize_status())
        .drop("error_message"),
        ["batch_id", "process_id", "source_table", "target_table"],
        ["start_time", "etl_id"],
        previous={"follows_failure": expr("status <=> 'failed'")},
    )
    restart_cases_sql = " ".join(
        f"WHEN count_if(process_id = {stage:d} AND status = 'success') = 0 THEN {stage:d}"
        for stage in Stage
    )
    mart_loaded_sql = f"process_id = {Stage.LOAD_DATAMARTS:d} AND status = 'success'"
    batches = runs.groupBy("batch_id").agg(
        expr("min(start_time) AS started_at"),
        expr(f"CASE {restart_cases_sql} END AS restart_process"),
        expr("count_if(follows_failure) AS retries"),
        expr(f"max(if({mart_loaded_sql}, end_time, NULL)) AS ended_at"),
    )
    lead_seconds = when(
        isnull("restart_process"), seconds_between("started_at", "ended_at")
    )
    return batches.withColumn("lead_seconds", lead_seconds).drop("ended_at")


def batch_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream lineage of each site, file and table per batch, with hop counts."""
    edges = filter_successful_runs(_read_run_log(spark, data_dir)).filter(
        "source_table != '' AND target_table != ''"
    )
    return find_shortest_paths(
        edges.selectExpr(
            "batch_id", "source_table AS upstream", "target_table AS downstream"
        ),
        graph="batch_id",
    )


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunLog(Warehouse.of(spark, data_dir)).all_runs()
