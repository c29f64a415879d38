"""Column expressions shared by several operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    forall,
    from_json,
    lit,
    regexp_count,
    zeroifnull,
)

from shelfline.sources.scratch import materialize

_DUPLICATE_CHUNK_SIZE = 1 << 14


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN elements."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<long>")


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index that distinguishes duplicate rows.

    Duplicates are shuffled only as counts. To avoid skew, heavily duplicated rows are split into
    chunks and repartitioned before being exploded.
    """
    chunk_size = _DUPLICATE_CHUNK_SIZE
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(df.groupBy(df.columns).count(), as_table=True)
    chunk_starts_expr = (
        f"explode(sequence({chunk_size}, count - 1, {chunk_size})) AS first_copy"
    )
    extra_chunks = counts.filter(f"count > {chunk_size}").selectExpr(
        "*", chunk_starts_expr
    )
    repartitioned_chunks = extra_chunks.repartition(
        num_partitions, *extra_chunks.columns
    )
    chunks = counts.selectExpr("*", "0L AS first_copy").union(repartitioned_chunks)
    copy_expr = f"explode(sequence(first_copy, least(first_copy + {chunk_size}, count) - 1)) AS copy"
    return chunks.selectExpr(*df.columns, copy_expr)
