"""Persist fitted models as single-row Parquet tables so that later jobs can reuse them."""

import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: pa.Array) -> None:
    """Write each array as a list column to ``path``, which must not already exist."""
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_arrays(spark: SparkSession, path: str, *names: str) -> list[pa.Array]:
    """Load the named arrays written by :func:`save_arrays`."""
    (batch,) = (
        spark.read.parquet(path).select(*names).toArrow().combine_chunks().to_batches()
    )
    return [column.flatten() for column in batch.columns]
