"""Operators for the SCD Type 2 product dimension and its insert-only variant."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from shelfline.functions.dates import to_local_date, timestamp_ntz_literal
from shelfline.functions.fingerprints import content_fingerprint
from shelfline.functions.text import strip
from shelfline.operators.membership import absent_rows
from shelfline.operators.picks import first_per_key
from shelfline.operators.schemas import union_sources
from shelfline.operators.sequences import get_max_key, number_rows, scan_groups
from shelfline.operators.sightings import filter_dated, latest, filter_named
from shelfline.operators.skew import find_hot_keys
from shelfline.schema import ATTRIBUTE_COLUMNS, BUCKET_KEY

# Default effective start for staged rows without a crawl time.
DEFAULT_RUN_TIME = datetime(2026, 1, 5)

DIMENSION_COLUMNS = ("product_id", *ATTRIBUTE_COLUMNS, "crawled_at", "date_key")
HISTORY_COLUMNS = (
    *(
        "product_id",
        "product_name",
        "version_no",
        "row_id",
        "sale_price_vnd",
        "source",
        "brand",
    ),
    *("effective_start", "effective_end", "is_current"),
)
CHANGE_TYPES = ("new", "unchanged", "late", "changed")

_NATURAL_KEY = ["product_name"]


def build_snapshot(
    staged: DataFrame, tiebreak: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest staged row for each product."""
    return latest(filter_named(staged), _NATURAL_KEY, tiebreak)


def build_daily_snapshots(
    staged: DataFrame, tiebreak: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest staged row for each product and ``crawl_day``."""
    return latest(filter_dated(staged), ["product_name", "crawl_day"], tiebreak)


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return each product's current version, taking the highest id if a corrupt history has several.

    Input bucketed by ``BUCKET_KEY`` keeps its bucketing.
    """
    current = _with_bucket_key(dimension).filter(f"is_current AND {BUCKET_KEY} != ''")
    keyed_by_name = current.withColumn("product_name", col(BUCKET_KEY)).drop(BUCKET_KEY)
    return first_per_key(keyed_by_name, _NATURAL_KEY, [desc("product_id")])


def with_version_columns(
    dimension: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Add any missing SCD columns, defaulting each row to a current version 1."""
    crawl_time_cols = [name for name in dimension.columns if name == "crawled_at"]
    defaults = {
        "effective_start": coalesce(*crawl_time_cols, timestamp_ntz_literal(run_time)),
        "effective_end": lit(None).cast("timestamp_ntz"),
        "is_current": lit(True),
        "version_no": lit(1),
    }
    return dimension.withColumns(
        {k: v for k, v in defaults.items() if k not in dimension.columns}
    )


def classify_changes(
    snapshot: DataFrame,
    dimension: DataFrame,
    run_time: datetime = DEFAULT_RUN_TIME,
    tracked_columns: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Classify each snapshot row by how it would be merged into the dimension.

    ``change_type`` is ``new``, ``unchanged``, ``changed`` or ``late``. A late change predates the
    current version, so applying it would expire that version before its start. Also adds
    ``current_product_id``, ``next_version_no`` and the next version's ``effective_start``.
    """
    fingerprint = content_fingerprint(tracked_columns)
    current = get_current_versions(
        dimension.withColumn("_content", fingerprint)
    ).selectExpr(
        "product_name",
        "product_id AS current_product_id",
        "version_no AS _version_no",
        "effective_start AS _since",
        "_content",
    )
    effective_start = coalesce("crawled_at", timestamp_ntz_literal(run_time))
    change_type = (
        when(isnull("current_product_id"), "new")
        .when(col("_staged") == col("_content"), "unchanged")
        .when(effective_start < col("_since"), "late")
        .otherwise("changed")
    )
    return (
        snapshot.withColumn("_staged", fingerprint)
        .join(current, "product_name", "left")
        .withColumns({"effective_start": effective_start, "change_type": change_type})
        .selectExpr(
            "* EXCEPT (_version_no, _since, _staged, _content)",
            """CASE change_type WHEN 'new' THEN 1 WHEN 'changed' THEN _version_no + 1 END
               AS next_version_no""",
        )
    )


def compare_daily_snapshots(
    staged: DataFrame, dimension: DataFrame, tiebreak: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Count new, changed and unchanged products per crawl day against the current dimension."""
    fingerprint = content_fingerprint()
    snapshots = build_daily_snapshots(
        staged.withColumn("staged", fingerprint), tiebreak
    )
    current = get_current_versions(dimension.withColumn("stored", fingerprint))
    current_count = dimension.filter("is_current").agg(count("*")).scalar()
    return (
        snapshots.join(current.select("product_name", "stored"), "product_name", "left")
        .groupBy("crawl_day")
        .agg(
            expr("count(*) AS total_stg"),
            expr("count_if(stored IS NULL) AS new_records"),
            expr("count_if(staged != stored) AS changed_records"),
            expr("count_if(staged = stored) AS unchanged"),
        )
        .select(
            "crawl_day",
            "total_stg",
            current_count.alias("dim_current"),
            "new_records",
            "changed_records",
            col("changed_records").alias("expire_candidates"),
            "unchanged",
        )
    )


def apply_changes(
    dimension: DataFrame,
    changes: DataFrame,
    max_id: int | None = None,
    align_buckets: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply :func:`classify_changes` output: expire superseded versions and insert new ones.

    Previously expired versions are excluded from the result, and extra columns are preserved. If
    ``dimension`` is a subset of buckets, pass the full table's ``max_id`` and an ``align_buckets``
    function that partitions the new rows to match.
    """
    pending = changes.filter("next_version_no IS NOT NULL")
    id_offset = get_max_key(dimension, "product_id") if max_id is None else max_id
    inserts = number_rows(pending, _NATURAL_KEY, "product_id", id_offset).selectExpr(
        *DIMENSION_COLUMNS,
        "effective_start",
        "true AS is_current",
        "next_version_no AS version_no",
    )
    expirations = pending.filter("change_type = 'changed'").selectExpr(
        f"product_name AS {BUCKET_KEY}",
        "current_product_id AS _closed",
        "effective_start AS _at",
    )
    should_expire = expr("coalesce(product_id = _closed, false)")
    existing_versions = (
        _with_bucket_key(dimension.filter("is_current IS NOT FALSE"))
        .join(expirations, BUCKET_KEY, "left")
        .withColumns(
            {
                "effective_end": when(should_expire, col("_at")).otherwise(
                    col("effective_end")
                ),
                "is_current": col("is_current") & ~should_expire,
            }
        )
        .drop(BUCKET_KEY, "_closed", "_at")
    )
    return union_sources(existing_versions, align_buckets(inserts))


def find_new_products(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the first staged row of each product not in the dimension, with a new surrogate key."""
    first_rows = first_per_key(filter_named(staged), _NATURAL_KEY, ["row_id"])
    existing_names = dimension.select(strip("product_name").alias("product_name"))
    id_offset = get_max_key(dimension, "product_id")
    with absent_rows(first_rows, existing_names, "product_name") as new_products:
        return number_rows(new_products, _NATURAL_KEY, "product_id", id_offset)


def build_daily_history(
    snapshots: DataFrame, content: Column, steps: str = "1"
) -> DataFrame:
    """Build the versions that loading :func:`build_daily_snapshots` day by day would produce.

    Each product has at most one row per calendar day, so plain windows are safe even for hot keys.
    ``steps`` is a SQL expression for each row's version number increment, which can exceed one when
    the row is the last version of an existing history.
    """
    window = Window.partitionBy("product_name").orderBy("crawled_at")
    change_rows = (
        snapshots.withColumn("_content", content)
        .withColumn("_before", lag("_content").over(window))
        .filter("_content IS DISTINCT FROM _before")
        .drop("_content", "_before")
    )
    return change_rows.withColumns(
        {
            "effective_start": col("crawled_at"),
            "effective_end": lead("crawled_at").over(window),
            "is_current": lead("crawled_at").over(window).isNull(),
            "version_no": F.sum(expr(steps)).over(window).cast("int"),
        }
    )


def backfill_history(staged: DataFrame) -> DataFrame:
    """Build the full history from staged rows, with the ids that daily merges would have assigned."""
    versions = build_daily_history(build_daily_snapshots(staged), content_fingerprint())
    return number_rows(
        versions, [to_local_date("effective_start"), "product_name"], "product_id"
    )


def extend_history(open_versions: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each product's open version, if any, plus new versions from later observations.

    ``observations`` has one row per product name and crawl time, so it can be heavily skewed.
    """
    columns = [*ATTRIBUTE_COLUMNS, "crawled_at"]
    timeline = open_versions.selectExpr(*columns, "version_no AS _step").union(
        observations.selectExpr(*columns, "1 AS _step")
    )
    scan = partial(
        scan_groups, key=_NATURAL_KEY, hot=find_hot_keys(timeline, _NATURAL_KEY)
    )
    hashed = timeline.withColumn("_content", content_fingerprint())
    with_previous = scan(
        hashed, order=["crawled_at"], previous={"_before": col("_content")}
    )
    change_rows = with_previous.filter("_content IS DISTINCT FROM _before")
    numbered = scan(
        change_rows, order=["crawled_at"], running={"_number": col("_step")}
    )
    next_start = {"effective_end": col("crawled_at")}
    versions = scan(numbered, order=[desc("crawled_at")], previous=next_start)
    return versions.selectExpr(
        *columns,
        "crawled_at AS effective_start",
        "effective_end",
        "effective_end IS NULL AS is_current",
        "int(_number) AS version_no",
    )


def _with_bucket_key(dimension: DataFrame) -> DataFrame:
    if BUCKET_KEY in dimension.columns:
        return dimension
    return dimension.withColumn(BUCKET_KEY, strip("product_name"))
