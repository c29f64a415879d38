"""Streaming job that monitors the start and finish events of ETL runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from shelfline.functions.dates import seconds_between
from shelfline.operators.runs import pair_run_events, normalize_status
from shelfline.sources.run_log import EVENT_FOLDER
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.feeds import TableStreamSource, create_stream_reader
from shelfline.streaming.runner import run_stream
from shelfline.streaming.sinks import Batch, KeyedTable

__all__ = ["stream_run_monitor"]


def stream_run_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slow_seconds: int = 3600,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert for each run that failed, was slow or is missing a start or finish event.

    Events come from the ``etl_events`` table and from the jobs' own event logs.
    An alert is deleted when a later event resolves it.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    has_event_logs = (warehouse.data_dir / EVENT_FOLDER).exists()
    source = TableStreamSource(
        warehouse.data_dir, "etl_events", files_per_batch, every, has_event_logs
    )
    duration_seconds = seconds_between("start.event_time", "finish.event_time")
    alert_type = (
        when(isnull("start"), "no_start")
        .when(isnull("finish"), "no_finish")
        .when(~normalize_status("finish.status").eqNullSafe("success"), "failed")
        .when(duration_seconds < 0, "clock_error")
        .when(duration_seconds > slow_seconds, "slow")
    )

    def build_run_alerts() -> DataFrame:
        runs_df = pair_run_events(source.rows().union(_read_log_events(source)))
        return runs_df.withColumn("alert", alert_type).selectExpr(
            "etl_id",
            "alert",
            "start.batch_id",
            "start.process_id",
            "start.event_time AS start_time",
            "finish.event_time AS end_time",
        )

    alerts = KeyedTable(warehouse, "run_alerts", build_run_alerts().schema, ["etl_id"])

    def update_alerts(batch_df: DataFrame, batch: Batch) -> None:
        alerts.upsert(batch_df, batch, delete=isnull("alert"))

    run_stream(warehouse, "run_alerts", source, build_run_alerts, update_alerts)
    return alerts.read()


def _read_log_events(source: TableStreamSource) -> DataFrame:
    reader = create_stream_reader(
        source.folder.spark, source.name, source.files_per_batch
    )
    return reader.json(source.folder.any_of([EVENT_FOLDER]) + "/[0-9]*")
