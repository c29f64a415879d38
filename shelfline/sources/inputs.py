"""Readers for the inputs shared by multiple jobs and queries."""

import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.operators.calendar import LAST_DAY, build_calendar, filter_by_calendar
from shelfline.operators.layout import (
    materialize_and_broadcast_if_small,
    repartition_small_table,
)
from shelfline.operators.schemas import union_sources
from shelfline.operators.sequences import get_max_key
from shelfline.operators.site_rules import build_site_rules
from shelfline.operators.versions import with_version_columns
from shelfline.schema import (
    CALENDAR_TABLE,
    DIMENSION_TABLE,
    STAGING_ARCHIVE_TABLE,
    STAGING_TABLE,
    TABLE_SCHEMAS,
)
from shelfline.sources.crawl_folder import (
    ALL_FILES_GLOB,
    list_crawl_files,
    name_matches,
    read_crawl_files,
    read_listed_files,
)
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse, create_empty_table, read_paths

_DAY_PARTITION_PATTERN = re.compile(r"/crawl_day=(\d{4})-\d\d-\d\d$")


def read_site_rules(
    warehouse: Warehouse, sites: Sequence[str] | None = None, with_labels: bool = False
) -> DataFrame:
    """Read the rules for all active sites, optionally restricted to ``sites``."""
    return build_site_rules(
        warehouse.read("crawl_site_config"),
        warehouse.read("crawl_selector_config"),
        warehouse.read("crawl_field_mapping") if with_labels else None,
        only=sites,
    )


def read_fetched_pages(warehouse: Warehouse, page_kind: str) -> DataFrame:
    """Read the successfully fetched ``product`` or ``list`` pages."""
    pages_df = warehouse.read("crawl_pages").filter(col("page_kind") == page_kind)
    return repartition_small_table(pages_df.filter("html IS NOT NULL"), "page_id")


def crawl_files(
    warehouse: Warehouse,
    crawl_dir: str | None,
    pattern: str,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
    first_day: date = date.min,
) -> DataFrame:
    """Read files matching the pattern from ``crawl_dir`` if given, else the ``crawl_files`` table.

    That table archives a folder as one row per file, so Spark avoids opening millions of files.
    ``file_filter`` filters on ``file_name`` and ``modified_at`` before any file is opened. Date
    subfolders before ``first_day`` are pruned from the listing it receives.
    """
    if crawl_dir and not file_filter:
        return read_crawl_files(warehouse.spark, [crawl_dir], pattern)
    if crawl_dir:
        listing_df = list_crawl_files(warehouse.spark, [crawl_dir], pattern, first_day)
        return read_listed_files(file_filter(listing_df))
    archived_df = warehouse.read("crawl_files").filter(
        name_matches("file_name", pattern)
    )
    archived_df = repartition_small_table(archived_df, "file_name")
    return file_filter(archived_df) if file_filter else archived_df


def read_files_by_name(
    warehouse: Warehouse, crawl_dir: str | None, names: DataFrame
) -> DataFrame:
    """Like :func:`crawl_files`, but select by distinct ``file_name`` values, ignoring missing files."""
    requested_df = materialize_and_broadcast_if_small(names)
    return crawl_files(
        warehouse,
        crawl_dir,
        ALL_FILES_GLOB,
        lambda files_df: files_df.join(requested_df, "file_name", "left_semi"),
    )


def read_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the dimension with its standard and schema-evolved columns; empty if it does not exist."""
    stored_df = with_version_columns(
        warehouse.read_as_stored(DIMENSION_TABLE, missing_ok=True)
    )
    return union_sources(
        stored_df, create_empty_table(warehouse.spark, TABLE_SCHEMAS[DIMENSION_TABLE])
    )


def open_dimension_table(warehouse: Warehouse) -> VersionedTable:
    """Wrap :func:`read_dimension` in a versioned table for comparisons and updates."""
    return VersionedTable(warehouse, DIMENSION_TABLE, read_dimension(warehouse))


def read_calendar(warehouse: Warehouse) -> DataFrame:
    """Read the stored date dimension, which must not be empty, or build the default if it is absent."""
    if not warehouse.exists(CALENDAR_TABLE):
        return build_calendar(warehouse.spark)
    calendar_df = warehouse.read(CALENDAR_TABLE)
    if calendar_df.isEmpty():
        raise ValueError(f"{CALENDAR_TABLE} is empty, so no row could get a date key")
    return calendar_df


def get_calendar_through(warehouse: Warehouse, end: date | int) -> DataFrame:
    """Build a calendar through a date or year end, extending at least as far as the stored one."""
    last_day = end if isinstance(end, date) else date(max(end, 1), 12, 31)
    current_last_day = LAST_DAY
    if warehouse.exists(CALENDAR_TABLE):
        current_last_day = read_calendar(warehouse).agg(F.max("full_date")).first()[0]
    return build_calendar(warehouse.spark, last=max(last_day, current_last_day))


def read_archived_days(
    warehouse: Warehouse, condition: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read archived staging rows for the days that match a SQL condition on calendar columns.

    The calendar covers the whole of the last archived year. Its ``columns`` are added to the result.
    """
    calendar_df = get_calendar_through(
        warehouse, _get_latest_partition_year(warehouse.paths(STAGING_ARCHIVE_TABLE))
    )
    return filter_by_calendar(
        warehouse.read(STAGING_ARCHIVE_TABLE), calendar_df, condition, columns
    )


def read_staged_days(warehouse: Warehouse, condition: str) -> DataFrame:
    """Like :func:`read_archived_days` for staging, whose loads are not always partitioned by day."""
    paths = warehouse.paths(STAGING_TABLE)
    unpartitioned_paths = [
        path for path in paths if not _DAY_PARTITION_PATTERN.search(path)
    ]
    unpartitioned_df = read_paths(
        warehouse.spark, TABLE_SCHEMAS[STAGING_TABLE], unpartitioned_paths
    )
    max_year = get_max_key(
        unpartitioned_df.selectExpr("year(date(crawled_at)) AS year"), "year"
    )
    calendar_df = get_calendar_through(
        warehouse, max(max_year, _get_latest_partition_year(paths))
    )
    return filter_by_calendar(
        warehouse.read_by_day(STAGING_TABLE), calendar_df, condition
    )


def _get_latest_partition_year(paths: Sequence[str]) -> int:
    return max(
        (int(match[1]) for match in map(_DAY_PARTITION_PATTERN.search, paths) if match),
        default=0,
    )
