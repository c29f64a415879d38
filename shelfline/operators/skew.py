"""Hot key detection and salted joins for skewed data."""

from collections.abc import Mapping, Sequence
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Maximum rows per task for a single key. Keys above this threshold are considered hot.
MAX_GROUP_ROWS_SETTING = "spark.shelfline.maxGroupRowsPerTask"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Salts are hash-partitioned, so each task needs several for an even distribution.
_SALTS_PER_TASK = 16

# Maps each hot key's hash to the number of tasks needed for its rows.
HotKeys = Mapping[int, int]


def find_hot_keys(
    df: DataFrame, key: Sequence[Column | str], row_count: float = inf
) -> HotKeys:
    """Find the most frequent hot keys in one pre-aggregated scan of the key columns.

    The scan is skipped if the supplied ``row_count`` is too low for any key to be hot.
    """
    max_rows = get_max_group_rows(df)
    if row_count <= max_rows:
        return {}
    key_counts = df.groupBy(xxhash64(*key)).count().filter(f"count > {max_rows}")
    top_keys = key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    return {key_hash: ceil(count / max_rows) for key_hash, count in top_keys}


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join to a possibly large lookup with few rows per key.

    Rows with hot keys are salted across tasks, and only their matching lookup rows are replicated.
    Pass ``hot`` to reuse a result of :func:`find_hot_keys`. Spark's built-in skew join handling
    does not apply when the lookup is aggregated by the join key, as it usually is here.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup, list(key), how)
    salted, replicated = _salt(df, lookup, key, hot)
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run an inner join, salting keys with many output rows even if their inputs are small.

    Adaptive query execution only detects skew in join inputs. Both sides are scanned twice.
    """
    max_rows = get_max_group_rows(left)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*key).alias("key_hash")
    all_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    pair_counts = all_keys.groupBy("key_hash").agg(
        expr("count_if(is_left) * count_if(NOT is_left) AS n")
    )
    top_keys = (
        pair_counts.filter(f"n > {max_rows}").orderBy(desc("n")).take(_MAX_HOT_KEYS)
    )
    hot = {
        hash_value: min(ceil(count / max_rows), num_partitions)
        for hash_value, count in top_keys
    }
    if not hot:
        return left.join(right, list(key))
    # An explicit partition count stops Spark from coalescing the small input partitions.
    salted, replicated = (
        side.repartition(num_partitions, *key, "_salt")
        for side in _salt(left, right, key, hot)
    )
    return salted.join(replicated, [*key, "_salt"]).drop("_salt")


def get_max_group_rows(df: DataFrame) -> int:
    """Return the configured maximum number of rows per task for a single key."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _salt(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    task_counts = expr(
        f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in hot.items())})"
    )
    key_hash = xxhash64(*key)
    num_salts = when(
        key_hash.isin(*hot), task_counts[key_hash] * _SALTS_PER_TASK
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted, replicated
