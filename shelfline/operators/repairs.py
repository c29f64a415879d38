"""Repair SCD Type 2 version histories. Existing rows keep their surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    isnotnull,
    lit,
    struct,
    when,
)

from shelfline.functions.fingerprints import content_fingerprint
from shelfline.functions.text import strip
from shelfline.operators.schemas import union_sources
from shelfline.operators.sequences import get_max_key, number_rows, scan_groups
from shelfline.operators.sightings import filter_dated, latest, filter_named
from shelfline.operators.skew import salted_join
from shelfline.operators.versions import get_current_versions
from shelfline.schema import ATTRIBUTE_COLUMNS
from shelfline.sources.scratch import materialize

_NATURAL_KEY = ["product_name"]
_CHAIN_COLUMNS = ("version_no", "effective_end", "is_current")


def compute_chain_corrections(versions_df: DataFrame) -> DataFrame:
    """Return ``product_id`` and corrected values (``mended``) for rows that break a version chain.

    In a valid chain, a product's versions are numbered from 1 by start time, each ends when the
    next starts, and only the last is open and current. Only the columns needed to check this are
    shuffled.
    """
    chain_df = versions_df.select(
        strip("product_name").alias("product_name"),
        "product_id",
        "effective_start",
        *_CHAIN_COLUMNS,
    )
    windowed_df = scan_groups(
        chain_df,
        _NATURAL_KEY,
        [desc("effective_start"), desc_nulls_first("version_no"), desc("product_id")],
        previous={"next_start": col("effective_start")},
        running={"from_end": lit(1)},
        total={"versions": lit(1)},
    )
    corrected_sql = """struct(
        int(versions - from_end + 1) AS version_no,
        next_start AS effective_end,
        from_end = 1 AS is_current
    ) AS mended"""
    mismatch_sql = " OR ".join(
        f"mended.{column} IS DISTINCT FROM {column}" for column in _CHAIN_COLUMNS
    )
    return (
        windowed_df.selectExpr("*", corrected_sql)
        .filter(mismatch_sql)
        .select("product_id", "mended")
    )


def apply_corrections(versions_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Apply the result of :func:`compute_chain_corrections`; ``is_repaired`` flags changed rows."""
    is_repaired = isnotnull("mended")
    corrected_columns = {
        c: when(is_repaired, col("mended")[c]).otherwise(col(c)) for c in _CHAIN_COLUMNS
    }
    joined_df = versions_df.join(corrections_df, "product_id", "left")
    return joined_df.withColumns(corrected_columns | {"is_repaired": is_repaired}).drop(
        "mended"
    )


def build_late_arriving_versions(
    staged_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Build versions, with new ids, from staged rows that predate their product's current version.

    The last such row per product and day is used, unless its content matches the preceding version.
    """
    current_starts_df = get_current_versions(dimension_df).selectExpr(
        "product_name", "effective_start AS since"
    )
    late_df = salted_join(
        filter_dated(staged_df), current_starts_df, _NATURAL_KEY
    ).filter("crawled_at < since")
    daily_df = latest(late_df, ["product_name", "crawl_day"])
    candidates_df = materialize(
        daily_df.selectExpr(
            *ATTRIBUTE_COLUMNS, "row_id", "crawled_at AS effective_start"
        )
    )

    fingerprint = content_fingerprint().alias("content")
    history_df = filter_named(get_product_versions(dimension_df, candidates_df))
    timeline_df = union_sources(
        candidates_df.select("*", fingerprint),
        history_df.select(
            "product_name", "effective_start", "version_no", "product_id", fingerprint
        ),
    )
    sort_order = ["effective_start", asc_nulls_last("version_no"), "product_id"]
    with_previous_df = scan_groups(
        timeline_df, _NATURAL_KEY, sort_order, previous={"before": col("content")}
    )
    new_versions_df = with_previous_df.filter(
        "product_id IS NULL AND content IS DISTINCT FROM before"
    )
    return number_rows(
        new_versions_df.selectExpr(
            *candidates_df.columns, "effective_start AS crawled_at"
        ),
        ["product_name", "effective_start"],
        "product_id",
        after=get_max_key(dimension_df, "product_id"),
    )


def get_product_versions(dimension_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the unmodified dimension rows whose stripped product name is in ``products_df``."""
    names_df = products_df.selectExpr("product_name AS _name").distinct()
    keyed_df = dimension_df.withColumn("_name", strip("product_name"))
    return salted_join(keyed_df, names_df, ["_name"], "left_semi").drop("_name")


def find_versions_to_reopen(dimension_df: DataFrame, cutoff: Column) -> DataFrame:
    """Return the ``product_id`` of each product's last pre-cutoff version, if a later load closed it.

    A version qualifies if it ends at or after the cutoff, or has no end although a later version
    exists. Map-side aggregation keeps a very long history from overloading a single task.
    """
    is_retained = (col("effective_start") >= cutoff).eqNullSafe(False)
    version = struct("version_no", "product_id", "effective_end")
    last_versions_df = dimension_df.groupBy(strip("product_name")).agg(
        F.max(when(is_retained, version)).alias("last"),
        bool_or(~is_retained).alias("has_lost"),
    )
    was_closed = coalesce(col("last.effective_end") >= cutoff, "has_lost")
    return last_versions_df.filter(isnotnull("last") & was_closed).select(
        "last.product_id"
    )
