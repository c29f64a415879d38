"""Stage 2: ingest raw records from crawl files into the landing layer.

Jobs read from the ``crawl_dir`` directory if given, otherwise from the ``crawl_files`` archive table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, expr, lit, timestamp_millis

from shelfline.operators.counting import observe_counts
from shelfline.operators.records import (
    explode_records,
    summarize_parsed_files,
    to_landing_rows,
    parse_files,
)
from shelfline.operators.runs import (
    get_batch_files,
    get_latest_run,
    filter_by_stage,
    filter_successful_runs,
)
from shelfline.operators.schemas import (
    to_record_map,
    collect_record_keys,
    flatten_record,
)
from shelfline.operators.skew import salted_join
from shelfline.plans.steps import cached
from shelfline.schema import (
    FILE_REPORT_TABLE,
    LANDING_NAME_IN_LOG,
    LANDING_TABLE,
    LISTING_COLUMNS,
    REPLAY_NAME_IN_LOG,
    TABLE_SCHEMAS,
    Stage,
)
from shelfline.sources.array_file import RANGE_BYTES, UnusableFileError, read_array_file
from shelfline.sources.crawl_folder import JSON_FILES_GLOB, SITE_FILES_GLOB
from shelfline.sources.inputs import crawl_files, read_files_by_name
from shelfline.sources.landing_table import LandingTable
from shelfline.sources.loads import APPEND, FULL
from shelfline.sources.run_log import RunLog
from shelfline.sources.scratch import materialize
from shelfline.sources.storage import Location
from shelfline.sources.warehouse import Warehouse, create_empty_table

__all__ = [
    "import_crawl_files",
    "land_open_schema",
    "land_unified_crawl_file",
    "load_logged_batches",
    "replay_loaded_batches",
]

LATEST = "latest"
UNIFIED_FILE = "unified_crawl.json"


def import_crawl_files(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    pattern: str = SITE_FILES_GLOB,
    files: Sequence[str] | None = None,
    first_day: date | str = date.min,
) -> DataFrame:
    """Incrementally append crawl file records to the landing table, skipping unusable files.

    Files are selected by ``pattern`` or listed explicitly in ``files``. Files already ingested are
    not read again, and unusable files are retried only after they change. Each file's status and
    record count are written to ``landed_files``. Pattern matching skips daily subdirectories before
    ``first_day``. Returns all rows ingested from files so far.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    landing = LandingTable(warehouse)
    source = str(crawl_dir or "crawl_files")
    with RunLog(warehouse).run(Stage.LOAD_STAGING, source, LANDING_NAME_IN_LOG) as run:
        if files is None:
            first_day = date.fromisoformat(str(first_day))
            pending_files = crawl_files(
                warehouse, crawl_dir, pattern, landing.unseen, first_day
            )
        else:
            file_names = spark.createDataFrame(
                [(name,) for name in set(files)], "file_name string"
            )
            found_files = read_files_by_name(warehouse, crawl_dir, file_names)
            pending_files = landing.unseen(
                file_names.join(found_files, "file_name", "left")
            )
        with cached(parse_files(pending_files)) as parsed:
            outcomes = landing.land(parsed, APPEND)
        run.inserted = report_file_outcomes(warehouse, "import_crawl_files", outcomes)
    return landing.rows_from_files()


def load_logged_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Overwrite the landing table with the files logged for each crawl batch, one run per file.

    ``batch`` is a batch id, or ``latest`` for the batch of the latest successful crawl; by default
    all batches are loaded. An unknown batch raises ``ValueError``. Returns the outcome for each
    crawl run's file.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _land_logged_files(
        warehouse, crawl_dir, Stage.EXTRACT, batch, "crawl_etl_id"
    )


def replay_loaded_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Restore the landing table by replaying the files loaded by each batch's logged landing runs.

    ``batch`` is as in ``load_logged_batches``. Each file is logged as a new landing run, but these
    runs are excluded from later replays, so replaying is idempotent. Returns the restored table.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    _land_logged_files(
        warehouse, crawl_dir, Stage.LOAD_STAGING, batch, "replayed_etl_id"
    )
    landed = spark.read.parquet(*LandingTable(warehouse).output.current_paths())
    return landed.select(
        "replayed_etl_id", "batch_id", "file_name", "position", *LISTING_COLUMNS
    )


def land_open_schema(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``open_listings`` with the records of all JSON files, one string column per key.

    The records may be wrapped in an object. If there are no records, the table is left unchanged.
    Returns the non-null values in long format, one row per record and field.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    with cached(
        parse_files(crawl_files(warehouse, crawl_dir, JSON_FILES_GLOB), unwrap=True)
    ) as parsed:
        record_count = report_file_outcomes(
            warehouse, "land_open_schema", summarize_parsed_files(parsed)
        )
        records = explode_records(parsed).drop("modified_at")
        flattened = flatten_record(records, collect_record_keys(records))
        landed = (
            warehouse.replace("open_listings", flattened)
            if record_count
            else flattened.limit(0)
        )
    field_values = explode(to_record_map(landed)).alias("field", "value")
    return landed.select("file_name", "position", field_values).filter(
        "value IS NOT NULL"
    )


def land_unified_crawl_file(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    *,
    file: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Overwrite the landing table with a full crawl stored in a single JSON file of any size.

    ``file`` defaults to ``unified_crawl.json`` in ``data_dir``. Its array may be wrapped in an
    object, and is read in splits of ``range_bytes``, one task each. A record's 1-based position
    becomes its id. A missing, empty or even partly malformed file is reported and logged as a failed
    run, leaving the table unchanged. Returns the ingested rows, keyed by ``position``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    source = Location(spark, file) if file else warehouse.data_dir / UNIFIED_FILE
    try:
        with RunLog(warehouse).run(
            Stage.LOAD_STAGING, str(source), LANDING_NAME_IN_LOG
        ) as run:
            run.inserted = _land_array_file(warehouse, source, range_bytes)
        status, landed = "ok", warehouse.read(LANDING_TABLE)
    except UnusableFileError as error:
        status, landed = str(error), create_empty_table(
            spark, TABLE_SCHEMAS[LANDING_TABLE]
        )
    warehouse.report(
        "land_unified_crawl_file", file=source, status=status, records=run.inserted
    )
    return landed.selectExpr("listing_id AS position", *LISTING_COLUMNS)


def report_file_outcomes(
    warehouse: Warehouse, job_name: str, outcomes: DataFrame
) -> int:
    """Record the outcome of each file, report the totals, and return the record count."""
    statuses = ("ok", "empty", "corrupt", "wrong_shape", "missing")
    rows, totals = observe_counts(
        outcomes, sum_of="records", **{s: f"status = '{s}'" for s in statuses}
    )
    warehouse.append(FILE_REPORT_TABLE, rows)
    record_count = totals.get["records"]
    warehouse.report(
        job_name, files={s: totals.get[s] for s in statuses}, records=record_count
    )
    return record_count


def _land_array_file(warehouse: Warehouse, file: Location, range_bytes: int) -> int:
    """Validate records while writing them, and commit the load only if all are valid."""
    chunks = read_array_file(file, range_bytes).withColumn(
        "size", array_size("records")
    )
    observed, counts = observe_counts(
        chunks, "size", faults="status != 'ok'", wrong_shape="status = 'wrong_shape'"
    )
    records = explode_records(observed).select(
        expr("before + position AS listing_id"),
        lit(file.name).alias("file_name"),
        timestamp_millis(lit(file.modified_at()))
        .cast("timestamp_ntz")
        .alias("modified_at"),
        "record",
    )
    with warehouse.output(LANDING_TABLE).new_load(FULL) as folder:
        to_landing_rows(records).write.parquet(str(folder))
        if error_count := counts.get["faults"]:
            raise UnusableFileError(
                "wrong_shape" if error_count == counts.get["wrong_shape"] else "corrupt"
            )
        if not counts.get["size"]:
            raise UnusableFileError("empty")
    return counts.get["size"]


def _land_logged_files(
    warehouse: Warehouse,
    crawl_dir: str | None,
    stage: Stage,
    batch: str | None,
    run_id_column: str,
) -> DataFrame:
    """Overwrite the landing table with the files logged by a stage's runs; return their outcomes.

    The id of the run that logged each file is stored in the column named by ``run_id_column``.
    """
    log = RunLog(warehouse)
    target_table = (
        REPLAY_NAME_IN_LOG if stage == Stage.LOAD_STAGING else LANDING_NAME_IN_LOG
    )
    logged_files = _get_logged_files(log.all_runs(), stage, batch).selectExpr(
        f"etl_id AS {run_id_column}",
        "batch_id",
        "file_name",
        "file_name AS source_table",
        f"'{target_table}' AS target_table",
    )
    with log.runs(Stage.LOAD_STAGING, logged_files, run_id_column) as runs:
        files = read_files_by_name(
            warehouse, crawl_dir, runs.select("file_name").distinct()
        )
        file_runs = runs.drop("source_table", "target_table")
        with_content = salted_join(
            file_runs, files.hint("merge"), ["file_name"], "left"
        )
        with cached(parse_files(with_content)) as parsed:
            LandingTable(warehouse).land(
                parsed.drop("etl_id"), FULL, copy_id=run_id_column
            )
            outcomes = materialize(
                parsed.selectExpr(
                    "etl_id",
                    run_id_column,
                    "batch_id",
                    "file_name",
                    "if(records IS NULL, 'failed', 'success') AS status",
                    "bigint(coalesce(array_size(records), 0)) AS records_inserted",
                    "if(records IS NULL, 'unusable file: ' || status, NULL) AS error_message",
                )
            )
        log.finish_runs(outcomes)
    return outcomes.drop("etl_id", "error_message")


def _get_logged_files(
    all_runs: DataFrame, stage: Stage, batch: str | None
) -> DataFrame:
    runs = filter_by_stage(all_runs, stage).filter(
        ~col("target_table").eqNullSafe(REPLAY_NAME_IN_LOG)
    )
    if batch is not None:
        candidates = runs if batch == LATEST else runs.filter(col("batch_id") == batch)
        if not (
            latest_run := get_latest_run(
                filter_successful_runs(candidates), "start_time"
            )
        ):
            raise ValueError(
                f"batch {batch!r} has no successful run of stage {stage:d}"
            )
        runs = runs.filter(col("batch_id") == latest_run.batch_id)
    return get_batch_files(runs, [stage])
