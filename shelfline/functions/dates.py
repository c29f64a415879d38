"""Helpers for crawl dates, date keys and durations. Timestamps are local, with no zone conversion."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    weekday,
    when,
)

from shelfline.functions.text import as_column, strip

_YEAR_PATTERN = r"(?!0000)\d{4}"

# Accepted formats for a user-supplied crawl date.
_CRAWL_DATE_PATTERNS = (
    rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    rf"{_YEAR_PATTERN}-\d\d?-\d\d?",
    rf"\d\d?-\d\d?-{_YEAR_PATTERN}",
    rf"\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d?:\d\d?",
    rf"{_YEAR_PATTERN}\d\d\d\d",
)

# Stored date key values that are treated as null, in lower case.
_NULL_KEY_VALUES = ("", "nan", "none", "nat", "null")


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def to_local_date(timestamp: Column | str) -> Column:
    """Cast a local timestamp to a date."""
    return as_column(timestamp).cast("date")


def parse_crawl_date(text: Column | str) -> Column:
    """Parse a crawl date in any accepted format to a timestamp, or null if malformed or invalid."""
    matched = regexp_extract(
        strip(text), rf"^(?:{'|'.join(_CRAWL_DATE_PATTERNS)})\z", 0
    )
    year_first = regexp_replace(matched, r"^(\d\d?)[/-](\d\d?)[/-](\d{4})", "$3-$2-$1")
    hyphenated = regexp_replace(year_first, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3")
    return hyphenated.try_cast("timestamp_ntz")


def to_date_key(timestamp: Column | str) -> Column:
    """Format a local timestamp as a ``yyyyMMdd`` date key."""
    return replace(to_local_date(timestamp).cast("string"), lit("-"))


def normalize_date_key(key: Column | str) -> Column:
    """Strip the ``.0`` suffix and padding that spreadsheets add to a date key; null if missing."""
    cleaned = strip(regexp_replace(as_column(key).cast("string"), r"\.0\z", ""))
    return when(~lower(cleaned).isin(*_NULL_KEY_VALUES), cleaned)


def week_start(timestamp: Column | str) -> Column:
    """Return the latest Monday on or before a date or local timestamp."""
    date = to_local_date(timestamp)
    return date_sub(date, weekday(date))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two local timestamps, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
