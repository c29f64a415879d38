"""Date dimension generation and lookups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.dates import to_local_date
from shelfline.operators.layout import broadcast_if_small, broadcast_if_within

FIRST_DAY = date(2005, 1, 1)
LAST_DAY = date(2025, 12, 31)

# Date dimension columns. Weeks are not ISO weeks: week 1 holds the days before the year's first
# Sunday or Monday, and on a Sunday, week_sunday_start is the previous Sunday.
_COLUMN_EXPRESSIONS = {
    "day_since_2005": "date_sk",
    "month_since_2005": "(year(full_date) - 2005) * 12 + month(full_date)",
    "day_of_week": "date_format(full_date, 'EEEE')",
    "calendar_month": "date_format(full_date, 'MMMM')",
    "calendar_year": "date_format(full_date, 'yyyy')",
    "calendar_year_month": "date_format(full_date, 'yyyy-MMM')",
    "day_of_month": "dayofmonth(full_date)",
    "day_of_year": "dayofyear(full_date)",
    "week_of_year_sunday": "sunday_week",
    "year_week_sunday": "format_string('%d-W%02d', year(full_date), sunday_week)",
    "week_sunday_start": "date_sub(full_date, weekday(full_date) + 1)",
    "week_of_year_monday": "monday_week",
    "year_week_monday": "format_string('%d-W%02d', year(full_date), monday_week)",
    "week_monday_start": "date_sub(full_date, weekday(full_date))",
    "holiday": "'Non-Holiday'",
    "day_type": "if(weekday(full_date) >= 5, 'Weekend', 'Weekday')",
}
_QUARTER_COLUMN_EXPRESSIONS = {
    "quarter": "concat('Q', quarter(full_date))",
    "quarter_since_2005": "(year(full_date) - 2005) * 4 + quarter(full_date)",
}


def build_calendar(
    spark: SparkSession,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    quarters: bool = False,
) -> DataFrame:
    """Build one row per day. ``date_sk`` is 1 for 2005-01-01 in any range, so keys are stable."""
    keys = spark.range(
        (first - FIRST_DAY).days + 1, (last - FIRST_DAY).days + 2, numPartitions=1
    )
    days = keys.selectExpr(
        "int(id) AS date_sk", f"DATE '{FIRST_DAY}' + int(id - 1) AS full_date"
    )
    with_weeks = days.selectExpr(
        "*",
        "int((dayofyear(full_date) + 7 - dayofweek(full_date)) div 7) + 1 AS sunday_week",
        "int((dayofyear(full_date) + 6 - weekday(full_date)) div 7) + 1 AS monday_week",
    )
    columns = _COLUMN_EXPRESSIONS | (_QUARTER_COLUMN_EXPRESSIONS if quarters else {})
    return with_weeks.selectExpr(
        "date_sk", "full_date", *(f"{v} AS {k}" for k, v in columns.items())
    )


def lookup_date_key(
    df: DataFrame, calendar: DataFrame, time_col: str = "crawled_at"
) -> DataFrame:
    """Set ``date_key`` to the calendar key for the date of ``time_col``, or null if unmatched."""
    if time_col not in df.columns:
        raise ValueError(f"date keys come from the column {time_col}, which is missing")
    joined = df.join(
        _broadcast_calendar_if_small(calendar),
        to_local_date(time_col) == col("full_date"),
        "left",
    )
    return joined.withColumn("date_key", col("date_sk")).drop("date_sk", "full_date")


def lookup_full_date(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``full_date`` for each ``date_key``, or null if the key is not in the calendar."""
    return df.join(
        _broadcast_calendar_if_small(calendar),
        col("date_key") == col("date_sk"),
        "left",
    ).drop("date_sk")


def filter_outside_calendar(
    df: DataFrame, calendar: DataFrame, time_col: str = "crawled_at"
) -> DataFrame:
    """Return rows whose ``time_col`` is null or falls on a date missing from the calendar."""
    return df.join(
        _broadcast_calendar_if_small(calendar),
        to_local_date(time_col) == col("full_date"),
        "left_anti",
    )


def filter_by_calendar(
    df: DataFrame, calendar: DataFrame, condition: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Filter rows by a calendar condition and replace ``crawl_day`` with the calendar ``columns``.

    If the input is partitioned by ``crawl_day``, dynamic partition pruning skips the files of all
    non-matching dates.
    """
    # Pruning requires a comparison predicate, which the caller's condition may not contain.
    filtered_calendar = calendar.filter(condition).filter(
        "full_date >= DATE '0001-01-01'"
    )
    days = filtered_calendar.select(col("full_date").alias("crawl_day"), *columns)
    return df.join(broadcast_if_within(days, days.count()), "crawl_day").drop(
        "crawl_day"
    )


def _broadcast_calendar_if_small(calendar: DataFrame) -> DataFrame:
    """Broadcast a stored calendar if its files are small. Spark can size a generated one itself."""
    return broadcast_if_small(calendar.select("date_sk", "full_date"))
