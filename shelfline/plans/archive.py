"""Archive staged rows, partitioned by crawl day so that days can be read independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from shelfline.functions.dates import to_local_date
from shelfline.schema import STAGING_ARCHIVE_TABLE, STAGING_TABLE
from shelfline.sources.inputs import read_archived_days
from shelfline.sources.warehouse import Warehouse

__all__ = ["archive_staging_by_day"]

WEEKEND_CONDITION = "day_type = 'Weekend'"


def archive_staging_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | str | None = None,
    days: str = WEEKEND_CONDITION,
    keep_archived: bool = False,
    fetch_only: bool = False,
) -> DataFrame:
    """Write deduplicated staged rows to ``stg_archive`` by crawl day, and read back selected days.

    Re-archiving a day overwrites its partition. With ``keep_archived``, only missing rows are
    added, which suits late-arriving data. Other partitions are unchanged. Rows without a crawl time
    go to the null partition, which is always merged. ``fetch_only`` skips the write.

    Returns rows that have a product name, with their date key and week. Reads ``day`` if given,
    otherwise the days matching ``days``, a SQL predicate on the calendar columns.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if not fetch_only:
        df = warehouse.read(STAGING_TABLE).withColumn(
            "crawl_day", to_local_date("crawled_at")
        )
        if warehouse.exists(STAGING_ARCHIVE_TABLE):
            rows_to_merge = df if keep_archived else df.filter("crawled_at IS NULL")
            df = df.union(_read_overlapping_archive(warehouse, rows_to_merge))
        warehouse.replace_days(STAGING_ARCHIVE_TABLE, df.distinct())
    day_filter = f"full_date = DATE '{date.fromisoformat(str(day))}'" if day else days
    archived = read_archived_days(
        warehouse, day_filter, ("date_sk", "year_week_monday")
    )
    return archived.filter("product_name IS NOT NULL")


def _read_overlapping_archive(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Read archived rows for the crawl days in ``df``, collecting only one value per day."""
    days = {day for (day,) in df.select("crawl_day").distinct().collect()}
    matches_day = coalesce(col("crawl_day").isin(days - {None}), lit(False))
    matches_null_day = isnull("crawl_day") & lit(None in days)
    return warehouse.read(STAGING_ARCHIVE_TABLE).filter(matches_day | matches_null_day)
