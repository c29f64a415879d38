"""Broadcast and repartitioning decisions based on measured data sizes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfline.operators.counting import materialize_and_count
from shelfline.sources.storage import list_input_files

BROADCAST_THRESHOLD_BYTES = 8 << 20
BROADCAST_ROWS = 200_000
_MAX_LOOKUP_FILES = 64


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the input files of ``df`` total at most ``max_bytes``.

    Spark estimates a join's size by multiplying its input sizes, so it would shuffle a large table
    against a lookup built by joining a few tiny ones. Above the limit, Spark picks the strategy.
    """
    files = list_input_files(df, _MAX_LOOKUP_FILES)
    return (
        broadcast(df)
        if files and sum(file.size() for file in files) <= max_bytes
        else df
    )


def materialize_and_broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast_if_within(*materialize_and_count(df), max_rows)


def broadcast_if_within(
    df: DataFrame, row_count: int, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count``, a known upper bound, is at most ``max_rows``."""
    return broadcast(df) if row_count <= max_rows else df


def repartition_small_table(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small Parquet table across all cores before expensive per-row work.

    Scan parallelism is limited to one core per row group. Tables with enough are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files = list_input_files(df, num_cores // 2)
    if files and sum(file.row_groups() for file in files) <= num_cores // 2:
        return df.repartition(num_cores, unique_column)
    return df
