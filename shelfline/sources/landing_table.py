"""Ingestion of crawl files into the landing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfline.operators.counting import observe_counts
from shelfline.operators.layout import broadcast_if_small, broadcast_if_within
from shelfline.operators.records import (
    explode_records,
    summarize_parsed_files,
    to_landing_rows,
)
from shelfline.operators.sequences import get_max_key, scan_groups
from shelfline.schema import (
    FILE_REPORT_TABLE,
    LANDING_TABLE,
    LISTING_COLUMNS,
    TABLE_SCHEMAS,
)
from shelfline.sources.loads import FULL, Load, OutputFolder
from shelfline.sources.warehouse import Warehouse, read_paths

_FILE_LANDING_SCHEMA = f"{TABLE_SCHEMAS[LANDING_TABLE]}, file_name string, position int"


class LandingTable:
    """The landing table. Each load is committed atomically with a file report stored in ``notes``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.output = warehouse.output(LANDING_TABLE)

    def land(
        self,
        parsed_df: DataFrame,
        kind: str,
        tag: str | None = None,
        *,
        crawl_date: str | None = None,
        copy_id: str | None = None,
        id_key: str | None = None,
    ) -> DataFrame:
        """Write ``parsed_df``, which should be cached, as one load and return its file report.

        IDs continue the existing sequence without gaps, ordered by modification time, file name
        and position. If a file appears more than once, the ``copy_id`` column must be unique per
        row. If ``id_key`` is given, records keep the ID stored under that key instead.
        """
        if kind != FULL:
            self.warehouse.take_over(LANDING_TABLE)
        join_key = copy_id or "file_name"
        max_id = 0 if kind == FULL else self._highest_id()
        order_by = ["modified_at", "file_name", join_key]
        running_totals = {"last_place": col("records")}
        # Only files of one status have records, so the running total can be partitioned by status.
        cumulative_df = scan_groups(
            summarize_parsed_files(parsed_df),
            ["status"],
            order_by,
            running=running_totals,
        )
        observed_df, observation = observe_counts(cumulative_df)
        with self.output.new_load(kind, tag) as folder:
            report_path = str(self.output.notes / folder.name)
            observed_df.write.parquet(report_path)
            report_df = read_paths(self.spark, observed_df.schema, [report_path])
            if id_key:
                listing_id = col("record")[id_key].cast("bigint")
            else:
                offsets_df = report_df.selectExpr(
                    join_key, "last_place - records AS before"
                )
                parsed_df = parsed_df.join(
                    broadcast_if_within(offsets_df, observation.get["rows"]), join_key
                )
                listing_id = expr(f"before + position + {max_id}")
            records_df = (
                explode_records(parsed_df)
                .withColumn("listing_id", listing_id)
                .drop("before")
            )
            to_landing_rows(records_df, crawl_date).write.mode("append").parquet(
                str(folder)
            )
        return report_df.drop("last_place")

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Filter out files that were already ingested, or were rejected and have not changed since."""
        output = OutputFolder(self.warehouse.home(LANDING_TABLE) / LANDING_TABLE)
        folders = [load.folder for load in output.current_loads()]
        report_names = set(output.notes.names())
        report_paths = [
            str(output.notes / f.name) for f in folders if f.name in report_names
        ]
        if unreported_paths := [
            str(folder) for folder in folders if folder.name not in report_names
        ]:
            ingested_df = read_paths(
                self.spark, "file_name string", unreported_paths
            ).distinct()
            files_df = files_df.join(ingested_df, "file_name", "left_anti")
        if report_paths:
            processed_df = read_paths(
                self.spark, TABLE_SCHEMAS[FILE_REPORT_TABLE], report_paths
            ).selectExpr(
                "file_name AS known_name",
                "modified_at AS known_time",
                "records > 0 AS has_landed",
            )
            join_condition = (
                "file_name = known_name AND (has_landed OR modified_at = known_time)"
            )
            files_df = files_df.join(
                broadcast_if_small(processed_df), expr(join_condition), "left_anti"
            )
        return files_df

    def outcomes(self, loads: Sequence[Load]) -> DataFrame:
        """Read the file reports for the given loads."""
        report_paths = [str(self.output.notes / load.folder.name) for load in loads]
        return read_paths(self.spark, TABLE_SCHEMAS[FILE_REPORT_TABLE], report_paths)

    def rows_from_files(self) -> DataFrame:
        """Read the listings ingested from crawl folders, with their source file and position."""
        landing_df = read_paths(
            self.spark, _FILE_LANDING_SCHEMA, self.output.current_paths()
        )
        return landing_df.filter("position IS NOT NULL").select(
            "file_name", "position", *LISTING_COLUMNS
        )

    def _highest_id(self) -> int:
        """Return the maximum listing ID. IDs increase across loads, so older loads are skipped."""
        reader = self.spark.read.schema("listing_id bigint")
        newest_first = map(
            reader.parquet, reversed(self.warehouse.paths(LANDING_TABLE))
        )
        return next(
            filter(
                None, (get_max_key(load_df, "listing_id") for load_df in newest_first)
            ),
            0,
        )
