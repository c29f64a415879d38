"""Row numbering and window functions that avoid sending a whole table or hot key to one task.

Both operators range-partition the rows, compute results within each partition, and then adjust for
the other partitions using a summary of one or two rows per partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shelfline.operators.skew import HotKeys, find_hot_keys
from shelfline.sources.scratch import materialize

Columns = Sequence[Column | str]
NamedColumns = Mapping[str, Column]


def number_rows(
    rows: DataFrame, order: Columns, name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order`` must be a total order."""
    partitioned_df, num_partitions = _range_partition(rows, order)
    partition_sizes = (
        dict(partitioned_df.groupBy("_slice").count().collect())
        if num_partitions > 1
        else {}
    )
    partition_starts = accumulate(
        (partition_sizes.get(index, 0) for index in range(num_partitions - 1)),
        initial=after + 1,
    )
    row_number = expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})[_slice] + _offset"
    )
    return partitioned_df.withColumn(name, row_number).drop("_slice", "_offset")


def get_max_key(rows: DataFrame, column: str) -> int:
    """Return the maximum value of a key column, or 0 if there are no rows."""
    return rows.agg(coalesce(F.max(column), lit(0))).first()[0]


def scan_groups(
    rows: DataFrame,
    key: Columns,
    order: Columns,
    previous: NamedColumns | None = None,
    running: NamedColumns | None = None,
    total: NamedColumns | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add window columns computed over each ordered group, handling skewed keys.

    ``previous`` gives the last non-null value in preceding rows (wrap values in a struct to get
    ``lag`` semantics), ``running`` a cumulative sum including the current row, and ``total`` a sum
    over the whole group. Uses a plain window unless there are hot keys, in which case groups are
    split across range partitions. Pass ``hot`` to reuse a result of :func:`find_hot_keys`.
    """
    previous, running, total = previous or {}, running or {}, total or {}
    if not (find_hot_keys(rows, key) if hot is None else hot):
        return rows.withColumns(
            _build_window_columns(key, order, previous, running, total)
        )

    partitioned_df, num_partitions = _range_partition(rows, [*key, *order])
    partitioned_df = partitioned_df.withColumn("_group", struct(*key))
    local_columns = _build_window_columns(
        ["_slice", "_group"], ["_offset"], previous, running, total
    )
    carries_df = broadcast(
        _compute_partition_carries(partitioned_df, previous, running, total)
    )
    adjusted_columns = {
        name: coalesce(name, f"_carried.{name}") for name in previous
    } | {
        name: col(name) + zeroifnull(f"_carried.{name}") for name in (*running, *total)
    }
    return (
        partitioned_df.repartitionById(num_partitions, "_slice")
        .withColumns(local_columns)
        .join(carries_df, ["_slice", "_group"], "left")
        .withColumns(adjusted_columns)
        .drop("_slice", "_offset", "_group", "_carried")
    )


def _range_partition(rows: DataFrame, order: Columns) -> tuple[DataFrame, int]:
    """Return the sorted rows with partition id (``_slice``) and offset, and the partition count.

    Range boundaries are sampled, so the result is materialized to keep them stable on task retries.
    """
    sorted_df = rows.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS _offset",
    )
    partitioned_df = materialize(sorted_df)
    return partitioned_df, max(partitioned_df.rdd.getNumPartitions(), 1)


def _build_window_columns(
    key: Columns,
    order: Columns,
    previous: NamedColumns,
    running: NamedColumns,
    total: NamedColumns,
) -> dict[str, Column]:
    window = Window.partitionBy(*key).orderBy(*order)

    def frame_up_to(end: int):
        return window.rowsBetween(Window.unboundedPreceding, end)

    def build_sums(values: NamedColumns, end: int) -> dict:
        return {
            name: F.sum(zeroifnull(value)).over(frame_up_to(end))
            for name, value in values.items()
        }

    previous_columns = {
        name: last(value, True).over(frame_up_to(-1))
        for name, value in previous.items()
    }
    return (
        previous_columns
        | build_sums(running, 0)
        | build_sums(total, Window.unboundedFollowing)
    )


def _compute_partition_carries(
    partitioned_df: DataFrame,
    previous: NamedColumns,
    running: NamedColumns,
    total: NamedColumns,
) -> DataFrame:
    """Compute the values carried from other partitions into each partition's first and last group.

    No other group can span a partition boundary, so the result has at most two rows per partition.
    """
    bounds_df = partitioned_df.groupBy("_slice").agg(
        F.min("_offset").alias("first"), F.max("_offset").alias("last")
    )
    boundary_groups_df = (
        partitioned_df.join(broadcast(bounds_df), "_slice")
        .filter("_offset IN (first, last)")
        .select("_slice", "_group")
    )
    partial_aggs_df = (
        partitioned_df.join(
            broadcast(boundary_groups_df), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(
            *(
                max_by(value, when(value.isNotNull(), col("_offset"))).alias(name)
                for name, value in previous.items()
            ),
            *(
                F.sum(zeroifnull(value)).alias(name)
                for name, value in (running | total).items()
            ),
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = struct(
        *(last(name, True).over(preceding_window).alias(name) for name in previous),
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *((F.sum(name).over(group_window) - col(name)).alias(name) for name in total),
    )
    return partial_aggs_df.select("_slice", "_group", carry.alias("_carried"))
