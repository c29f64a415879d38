"""Sharding with jump consistent hashing, using only DataFrame operations.

See Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014). It needs no
lookup table, and adding a shard moves a proportional share of keys to it without moving any others.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from shelfline.functions.text import as_column, quoted
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.skew import get_max_group_rows
from shelfline.sources.scratch import materialize

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1

# A key takes about ln(num_shards) jumps, so no 64-bit key is expected to reach this limit.
_MAX_JUMPS = 128

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the published algorithm exactly."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"cannot make {num_shards} shards")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        scale = float(1 << 31) / (shiftright(high, 1) + 1)
        next_state = make_state(
            high, low, state["target"], floor((state["target"] + 1) * scale)
        )
        return when(state["target"] < num_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        error = raise_error(lit("the jump hash did not settle"))
        return (
            when(state["target"] < num_shards, error)
            .otherwise(state["shard"])
            .cast("int")
        )

    initial = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), lit(0), lit(0)
    )
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(jumps, initial, jump, extract_shard)


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard of a key of any type, hashed as a string. All null keys share one shard."""
    return jump_hash(xxhash64(as_column(key).cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    shuffle_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based position in that shard.

    Slots are ordered by a hash of the ``shuffle_by`` columns. Each shard is split into slices by
    hash range so that separate tasks can number them, with a single shuffle of the rows. Rows with
    duplicate or null ``shuffle_by`` values are all kept and get adjacent slots, ordered by a hash
    of their string and numeric columns. If they skew a slice, the rows are materialized and
    range-partitioned by sampling instead, which produces the same slots.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = ceil(_SLICES_PER_TASK * num_tasks / num_shards)
    df = df.drop("shard", "slot")
    sort_hash = xxhash64(
        lit("slot"), *(col(name).cast("string") for name in shuffle_by)
    )
    tiebreak_fields = (
        f for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    )
    tiebreak_cols = [col(quoted(field.name)) for field in tiebreak_fields]
    sharded_df = df.select(
        struct(*map(quoted, df.columns)).alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        sort_hash.alias("draw"),
        shiftright(shiftright(sort_hash, 32) * num_slices, 32).alias("slice"),
        xxhash64(sort_hash, *tiebreak_cols, *map(isnull, tiebreak_cols)).alias("tie"),
    )

    # One row per slice, so the table size is bounded by the configuration, not the data volume.
    slice_counts = materialize(
        sharded_df.groupBy("shard", "slice").count(), as_table=True
    )
    max_slice_rows, total_rows = slice_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if max_slice_rows and max_slice_rows > max(
        get_max_group_rows(df), 2 * total_rows / num_tasks
    ):
        return _assign_slots_by_sampling(sharded_df, slice_counts, num_shards)
    shard_window = Window.partitionBy("shard").orderBy("slice")
    offsets_df = slice_counts.withColumn(
        "base", F.sum("count").over(shard_window) - col("count")
    )
    offsets_df = broadcast_if_within(offsets_df, num_shards * (num_slices + 1))

    slice_window = Window.partitionBy("shard", "slice").orderBy("draw", "tie")
    slot = col("base") + row_number().over(slice_window) - 1
    joined_df = sharded_df.join(offsets_df, ["shard", "slice"], "left")
    return joined_df.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _assign_slots_by_sampling(
    sharded_df: DataFrame, slice_counts: DataFrame, num_shards: int
) -> DataFrame:
    """Assign slots by range partitioning. A materialized row id lets duplicates span partitions."""
    numbered_df = materialize(
        sharded_df.withColumn("number", monotonically_increasing_id()), as_table=True
    )
    ranked_df = with_prefix_sums(
        numbered_df, ["shard", "draw", "tie", "number"], ahead=lit(1)
    )
    shard_counts = slice_counts.groupBy("shard").agg(F.sum("count").alias("count"))
    offsets_df = broadcast_if_within(
        with_prefix_sums(shard_counts, ["shard"], base=col("count")), num_shards
    )
    return ranked_df.join(offsets_df, "shard").select(
        "row.*", "shard", expr("ahead - base AS slot")
    )


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * multiplier + 1`` modulo 2**64 on 32-bit halves, as SQL integers do not wrap.

    The multiplier's low half is treated as negative, which keeps every product below 2**63.
    """
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = _LCG_MULTIPLIER - (multiplier_high << 32)
    product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(
        _LOW_32_BITS_MASK
    ) + low * multiplier_high
    upper = cross_terms + shiftright(product, 32)
    return upper.bitwiseAND(_LOW_32_BITS_MASK), product.bitwiseAND(_LOW_32_BITS_MASK)
