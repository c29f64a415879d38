"""Compute global prefix sums in a given sort order, using only DataFrame operations."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from shelfline.llm.columns import long_array
from shelfline.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add a column for each named integer expression, holding its sum over all preceding rows.

    Rows are range-partitioned, each partition is summed by its own task, and only the partition
    totals are collected. Range boundaries are sampled, so the partitions are materialized before
    being read twice. Sampling evaluates ``df`` an extra time, so it should be cheap to read.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, as_table=True)
    totals_df = materialized_df.groupBy("_slice").agg(
        *(F.sum(v).alias(name) for name, v in value_cols.items())
    )
    totals = {row["_slice"]: row for row in totals_df.collect()}
    num_partitions = max(totals, default=0) + 1
    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def prefix_sum(name: str) -> Column:
        partition_sums = (
            totals[index][name] if index in totals else 0
            for index in range(num_partitions)
        )
        partition_offset = long_array(accumulate(partition_sums, initial=0))[
            col("_slice")
        ]
        return partition_offset + zeroifnull(
            F.sum(value_cols[name]).over(preceding_window)
        )

    result_df = materialized_df.repartitionById(num_partitions, "_slice").withColumns(
        {name: prefix_sum(name) for name in value_cols}
    )
    return result_df.drop("_slice")
