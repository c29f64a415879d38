"""Exact quantiles per group, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts
each distinct value first, then uses the cumulative counts to find the value at a given rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfline.operators.counting import materialize_and_count
from shelfline.operators.sequences import scan_groups
from shelfline.operators.skew import find_hot_keys


def add_cumulative_counts(
    counts_df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative and total counts required by the aggregates below.

    Expects one row per key and value, with its ``count``.
    """
    materialized_df, row_count = materialize_and_count(counts_df)
    window_sums = {
        "running": {"last_place": col("count")},
        "total": {"places": col("count")},
    }
    return scan_groups(
        materialized_df,
        key,
        [value_column],
        hot=find_hot_keys(materialized_df, key, row_count),
        **window_sums,
    )


def percentile_agg(value_column: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile (the rank is rounded up)."""
    return _value_at_rank(value_column, f"(places * {percent} + 99) div 100")


def median_agg(value_column: str) -> Column:
    """Return an aggregate expression for the median, averaging the middle two for even counts."""
    return (
        _value_at_rank(value_column, "(places + 1) div 2")
        + _value_at_rank(value_column, "places div 2 + 1")
    ) / 2


def compute_medians(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` and count of ``values`` per key. The column must have no nulls."""
    cumulative_df = add_cumulative_counts(
        df.groupBy(*key, value_column).count(), key, value_column
    )
    return cumulative_df.groupBy(*key).agg(
        median_agg(value_column).alias("median"), F.sum("count").alias("values")
    )


def _value_at_rank(value_column: str, rank_sql: str) -> Column:
    return expr(f"min({value_column}) FILTER (WHERE last_place >= {rank_sql})")
