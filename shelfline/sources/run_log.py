"""Audit log of job runs.

Each run writes a start and a finish event as JSON under ``run_events``. The log is append-only, so
the run of a killed job still appears as started.
"""

import json
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfline.operators.runs import events_to_run_log, get_latest_run, filter_by_stage
from shelfline.operators.sequences import number_rows
from shelfline.schema import TABLE_SCHEMAS, Stage
from shelfline.sources.warehouse import Warehouse, create_empty_table

EVENT_FOLDER = "run_events"


@dataclass
class Run:
    """A run in progress. The job sets the row counts, which are logged when the run succeeds."""

    etl_id: int
    inserted: int = 0
    updated: int = 0
    skipped: int = 0


class RunLog:
    """Records runs under a single batch ID, derived from the current time by default."""

    def __init__(self, warehouse: Warehouse, batch_id: str | None = None):
        self.warehouse = warehouse
        self.batch_id = batch_id or f"batch_{datetime.now():%Y%m%d%H%M%S}"
        self._folder = warehouse.out_dir / EVENT_FOLDER
        self._lock = threading.Lock()
        self._first_id = self._last_id = time.time_ns()

    @classmethod
    def after(cls, warehouse: Warehouse, stage: Stage) -> "RunLog":
        """Create a log that reuses the batch ID of the given stage's latest logged run, if any."""
        log = cls(warehouse)
        if log._event_folders():
            latest_run = get_latest_run(
                filter_by_stage(log._logged_runs(), stage), "start_time"
            )
            log.batch_id = latest_run.batch_id if latest_run else log.batch_id
        return log

    @contextmanager
    def run(self, stage: Stage, source: str, target: str) -> Iterator[Run]:
        """Log the block as one run: successful on normal exit, or failed with the error it raises."""
        run = Run(self._next_id())
        self._send(
            run,
            "start",
            batch_id=self.batch_id,
            process_id=stage,
            source_table=source,
            target_table=target,
            status="started",
        )
        try:
            yield run
        except BaseException as error:
            self._send(
                run, "finish", status="failed", error_message=str(error) or repr(error)
            )
            raise
        self._send(
            run,
            "finish",
            status="success",
            records_inserted=run.inserted,
            records_updated=run.updated,
            records_skipped=run.skipped,
        )

    @contextmanager
    def runs(
        self, stage: Stage, runs_df: DataFrame, order_by: str
    ) -> Iterator[DataFrame]:
        """Log the start of multiple runs executed by one Spark job, and yield them with ``etl_id``.

        ``runs_df`` must have the log's batch and table columns; IDs are assigned in ``order_by``
        order. The block must end with :meth:`finish_runs`. If it raises, all runs are marked failed.
        """
        numbered_df = number_rows(runs_df, [order_by], "etl_id")
        # Step by two to reserve an ID for each run's finish event.
        started_df = numbered_df.withColumn(
            "etl_id", self._next_id() + 2 * col("etl_id")
        )
        fields = (
            f"{stage:d} AS process_id",
            "'started' AS status",
            "etl_id AS event_id",
        )
        self._send_all(
            started_df, "start", "batch_id", "source_table", "target_table", *fields
        )
        try:
            yield started_df
        except BaseException as error:
            failed_df = started_df.selectExpr(
                "etl_id", "'failed' AS status", "0L AS records_inserted"
            )
            self.finish_runs(
                failed_df.withColumn("error_message", lit(str(error) or repr(error)))
            )
            raise

    def finish_runs(self, runs_df: DataFrame) -> None:
        """Log the ``status``, ``records_inserted`` and ``error_message`` of started runs."""
        fields = (
            "status",
            "records_inserted",
            "error_message",
            "etl_id + 1 AS event_id",
        )
        self._send_all(runs_df, "finish", *fields)

    def own_runs(self) -> DataFrame:
        """Return one row per run logged since this instance was created."""
        return self._logged_runs().filter(col("etl_id") > self._first_id)

    def all_runs(self) -> DataFrame:
        """Return the union of the warehouse's ``etl_log`` table and all runs in the event log."""
        etl_log_df = self.warehouse.read("etl_log", missing_ok=True)
        if not self._event_folders():
            return etl_log_df
        return etl_log_df.unionByName(self._logged_runs().select(*etl_log_df.columns))

    def _event_folders(self) -> list[str]:
        folders = (self._folder, self.warehouse.data_dir / EVENT_FOLDER)
        return list(dict.fromkeys(str(folder) for folder in folders if folder.exists()))

    def _logged_runs(self) -> DataFrame:
        spark = self.warehouse.spark
        folders = self._event_folders()
        if not folders:
            return events_to_run_log(
                create_empty_table(spark, TABLE_SCHEMAS["etl_events"])
            )
        reader = spark.read.schema(TABLE_SCHEMAS["etl_events"])
        return events_to_run_log(reader.json(folders, recursiveFileLookup=True))

    def _next_id(self) -> int:
        """Return a timestamp-based ID, so that IDs increase across jobs without a shared counter."""
        with self._lock:
            self._last_id = max(self._last_id + 1, time.time_ns())
            return self._last_id

    def _send(self, run: Run, event_type: str, **fields) -> None:
        event = {
            "event_id": self._next_id(),
            "etl_id": run.etl_id,
            "event_type": event_type,
            "event_time": datetime.now().isoformat(),
            **fields,
        }
        (self._folder / f"{run.etl_id}-{event_type}.json").publish(
            json.dumps(event) + "\n"
        )

    def _send_all(self, runs_df: DataFrame, event_type: str, *fields: str) -> None:
        event_fields = (
            f"'{event_type}' AS event_type",
            f"'{datetime.now().isoformat()}' AS event_time",
        )
        folder = self._folder / f"{self._next_id()}-{event_type}"
        runs_df.selectExpr("etl_id", *event_fields, *fields).write.json(str(folder))
