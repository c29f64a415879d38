"""Streaming jobs that read crawl files from ``crawl_dir`` or, if it is unset, the archive table.

Crawlers should write to a temporary name, such as ``*.tmp``, and rename on completion. With one
subfolder per day, such as ``2025-11-21``, each trigger lists only the days that have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.operators.cleaning import clean_listings
from shelfline.operators.picks import first_per_key
from shelfline.operators.records import explode_records, to_landing_rows, parse_files
from shelfline.operators.sightings import filter_named
from shelfline.operators.skew import salted_join
from shelfline.operators.versions import extend_history
from shelfline.plans.steps import cached
from shelfline.schema import ATTRIBUTE_COLUMNS, FILE_REPORT_TABLE, TABLE_SCHEMAS
from shelfline.sources.crawl_folder import (
    SITE_FILES_GLOB,
    name_matches,
    read_listed_files,
)
from shelfline.sources.landing_table import LandingTable
from shelfline.sources.loads import APPEND
from shelfline.sources.storage import Location
from shelfline.sources.warehouse import Warehouse, create_empty_table
from shelfline.streaming.feeds import FolderStreamSource, TableStreamSource
from shelfline.streaming.runner import get_checkpoint_location, run_stream
from shelfline.streaming.sinks import AppendTableSink, Batch, KeyedTable

__all__ = ["stream_crawl_files_to_landing", "stream_product_dimension"]

_STREAMED_TAG = "streamed"
_OBSERVATION_KEY = ["product_name", "crawled_at"]
_OBSERVATION_COLUMNS = [
    *ATTRIBUTE_COLUMNS,
    "crawled_at",
    "date(crawled_at) AS crawl_day",
]
_LOAD_ORDER = ["file_name", "position"]
_VERSION_KEY = ["product_name", "version_no"]


def stream_crawl_files_to_landing(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each new crawl file exactly once and record its outcome in ``landed_files``.

    Files are deduplicated against the landing table itself, so replayed micro-batches and files
    that were already imported are not loaded twice.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    name = "crawl_files_to_landing"
    source = _create_feed(
        warehouse, name, crawl_dir, files_per_batch, every, contents=False
    )
    landing = LandingTable(warehouse)

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_files_df = landing.unseen(batch_df)
        with cached(
            parse_files(read_listed_files(new_files_df) if crawl_dir else new_files_df)
        ) as parsed_df:
            landing.land(parsed_df, APPEND, _STREAMED_TAG)
        _report_streamed_files(landing)

    run_stream(warehouse, name, source, lambda: _read_site_files(source), ingest_batch)
    return landing.rows_from_files()


def stream_product_dimension(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 table ``product_versions`` as crawl files arrive.

    Cleaned records are stored in ``product_sightings``. Each micro-batch rolls its products back to
    its earliest timestamp and replays their observations from there. In-order files replay only
    the batch itself, while late-arriving files are inserted at the correct point in the history.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    name = "product_versions"
    source = _create_feed(
        warehouse, name, crawl_dir, files_per_batch, every, contents=True
    )
    empty_versions_df = create_empty_table(spark, TABLE_SCHEMAS["dim_product"]).drop(
        "product_id", "date_key"
    )
    empty_versions_df = _with_end_date(empty_versions_df)
    observation_ddl = empty_versions_df.selectExpr(*_OBSERVATION_COLUMNS).schema.toDDL()
    observations = AppendTableSink(
        warehouse,
        "product_sightings",
        f"{observation_ddl}, file_name string, position int",
    )
    versions = KeyedTable(
        warehouse, name, empty_versions_df.schema, _VERSION_KEY, order="end_day"
    )

    def merge_batch(files: DataFrame, batch: Batch) -> None:
        observations.append(_extract_observations(files), batch)
        appended_df = observations.written_by(batch)
        min_crawled_at = appended_df.agg(F.min("crawled_at").cast("string")).first()[0]
        if min_crawled_at is None or versions.has(batch):
            versions.skip(batch)
            return
        since = f"TIMESTAMP_NTZ '{min_crawled_at}'"
        names = appended_df.select("product_name").distinct()
        recent_df = observations.read().filter(
            f"crawl_day >= date({since}) AND crawled_at >= {since}"
        )
        matched_df = salted_join(recent_df, names, ["product_name"], "left_semi")
        replay_df = first_per_key(matched_df, _OBSERVATION_KEY, _LOAD_ORDER)
        affected_df = (
            get_versions_since(versions, names, since)
            if batch.number
            else empty_versions_df
        )
        rebuilt_df = extend_history(
            affected_df.filter(f"effective_start < {since}"), replay_df
        )
        versions.upsert(_with_end_date(rebuilt_df), batch, superseding=affected_df)

    run_stream(warehouse, name, source, lambda: _read_site_files(source), merge_batch)
    output_columns = (
        "sale_price_vnd",
        "source",
        "brand",
        "effective_start",
        "effective_end",
        "is_current",
    )
    return versions.read().selectExpr(*_VERSION_KEY, *output_columns)


def get_versions_since(versions: KeyedTable, names: DataFrame, since: str) -> DataFrame:
    """Return the given products' versions that had not ended by ``since``, skipping older history.

    The scan also returns stale states of versions that have ended. These are filtered out by
    version number, which is lower than that of the last version to start before ``since``.
    """
    candidates_df = versions.read(
        names, scan=f"end_day IS NULL OR end_day >= date({since})"
    )
    earlier_by_product = candidates_df.filter(f"effective_start < {since}").groupBy(
        "product_name"
    )
    effective_version_df = earlier_by_product.agg(F.max("version_no").alias("in_force"))
    joined_df = salted_join(
        candidates_df, effective_version_df, ["product_name"], "left"
    )
    return joined_df.filter("version_no >= coalesce(in_force, 0)").drop("in_force")


def _create_feed(
    warehouse: Warehouse,
    name: str,
    crawl_dir: str | None,
    files_per_batch: int | None,
    every: str | None,
    contents: bool,
) -> FolderStreamSource | TableStreamSource:
    if not crawl_dir:
        return TableStreamSource(
            warehouse.data_dir, "crawl_files", files_per_batch, every
        )
    folder = Location(warehouse.spark, crawl_dir)
    checkpoint = get_checkpoint_location(warehouse, name)
    return FolderStreamSource(folder, checkpoint, contents, files_per_batch, every)


def _read_site_files(source: FolderStreamSource | TableStreamSource) -> DataFrame:
    return source.rows().filter(name_matches("file_name", SITE_FILES_GLOB))


def _report_streamed_files(landing: LandingTable) -> None:
    """Append file outcomes for streamed loads that have not been reported yet.

    Each report is tagged with the last load it covers, so any missed on shutdown are backfilled.
    """
    last_report = landing.warehouse.output(FILE_REPORT_TABLE).newest_tagged_load()
    streamed_loads = [
        load for load in landing.output.complete_loads() if load.tag == _STREAMED_TAG
    ]
    pending_loads = [
        load
        for load in streamed_loads
        if last_report is None or load.number > int(last_report.tag)
    ]
    landing.warehouse.append(
        FILE_REPORT_TABLE,
        landing.outcomes(pending_loads),
        str(pending_loads[-1].number),
    )


def _with_end_date(versions: DataFrame) -> DataFrame:
    """Add ``end_day`` for row group pruning, which works on dates but not ``TIMESTAMP_NTZ``."""
    return versions.withColumn("end_day", col("effective_end").cast("date"))


def _extract_observations(files: DataFrame) -> DataFrame:
    landing_df = to_landing_rows(explode_records(parse_files(files)))
    cleaned_df = clean_listings(landing_df).filter("rejection IS NULL")
    return filter_named(cleaned_df).selectExpr(*_OBSERVATION_COLUMNS, *_LOAD_ORDER)
