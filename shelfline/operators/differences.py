"""Finding the few rows in which two large tables differ, without shuffling the others.

Each table is first reduced to a count and a checksum per range of keys. Those are summed inside
the map tasks, so little is shuffled. Only the ranges that disagree are then compared row by row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, xxhash64

from shelfline.functions.text import quoted
from shelfline.operators.layout import broadcast_if_few

RANGE_KEYS = 4096


def differing_rows(
    wanted: DataFrame, stored: DataFrame, key: str, range_keys: int = RANGE_KEYS
) -> DataFrame:
    """The ``key`` with its whole ``wanted`` and ``stored`` rows, wherever those two differ.

    The key is an integer that is never null and never repeats. A row that a table lacks is null.
    The columns of ``wanted`` are compared, and must have the same types in ``stored``; null equals
    only null. A range that differs goes unnoticed with a chance of about one in 2^64.
    """
    if range_keys < 1:
        raise ValueError("a range must hold at least one key")
    key_range = expr(f"{quoted(key)} div {range_keys} AS _range")
    sides = [
        rows.select(key, key_range, struct("*").alias(name))
        for name, rows in (("wanted", wanted), ("stored", stored))
    ]
    ranges = broadcast_if_few(_unequal_ranges(*sides, wanted.columns))
    left, right = (
        side.join(ranges, "_range", "left_semi").drop("_range") for side in sides
    )
    as_stored = struct(*(col("stored")[name].alias(name) for name in wanted.columns))
    return left.join(right, key, "full").filter(~col("wanted").eqNullSafe(as_stored))


def _unequal_ranges(
    wanted: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One table's rows count positive and the other's negative, so equal ranges sum to nothing."""

    def signed(rows: DataFrame, name: str, sign: int) -> DataFrame:
        values = [col(name)[column] for column in columns]
        # The hash passes over nulls, and would miss a value that moved into an empty column.
        checksum = xxhash64(*values, *map(isnull, values)).cast("decimal(20,0)")
        return rows.select(
            "_range", lit(sign).alias("rows"), (checksum * sign).alias("checksum")
        )

    both = signed(wanted, "wanted", 1).union(signed(stored, "stored", -1))
    sums = both.groupBy("_range").agg(
        expr("sum(rows) != 0 OR sum(checksum) != 0 AS differs")
    )
    return sums.filter("differs").select("_range")
