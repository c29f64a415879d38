"""Pack sequences into token-budgeted batches, using length buckets that minimise padding."""

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit

from shelfline.functions.text import as_column
from shelfline.llm.columns import long_array, number_duplicates
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.sources.scratch import materialize


def pack_batches(
    docs: DataFrame,
    length: Column | str,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch; ``length`` is a document's token count.

    Each output row is one sequence: ``n_tokens`` of ``doc_id`` from ``start``, padded to its
    bucket's ``padded_length``, at ``slot`` of ``batch_id``. No batch exceeds ``batch_tokens``
    including padding, and only the last batch of each bucket can be partial. Sequences are assigned
    in a seeded random order, using a range sort that can split a bucket of any size across tasks.

    A document longer than ``max_length`` is split into several sequences, so nothing is truncated
    and the length histogram has at most ``max_length`` rows. A null, zero or negative length yields
    one empty sequence. Duplicate rows and rows with a null id are packed like any other.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    sequences_df = materialize(
        _split_into_sequences(docs, as_column(length), max_length, seed), as_table=True
    )
    seq_length = greatest("n_tokens", lit(1))
    histogram = dict(sequences_df.groupBy(seq_length).count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets)

    bucket_sizes = [0] * len(boundaries)
    for num_tokens, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, num_tokens)] += count
    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    batch_counts = [
        -(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    def lookup_by_bucket(values) -> Column:
        return long_array(values)[col("bucket")]

    bucket = F.size(
        F.filter(long_array(boundaries), lambda boundary: boundary < seq_length)
    )
    indexed_df = with_prefix_sums(
        sequences_df.withColumn("bucket", bucket),
        ["bucket", "draw", "doc_id"],
        place=lit(1),
    )
    index_in_bucket = col("place") - lookup_by_bucket(
        accumulate(bucket_sizes, initial=0)
    )
    batch_in_bucket = call_function(
        "div", index_in_bucket, lookup_by_bucket(batch_sizes)
    )
    return indexed_df.select(
        "doc_id",
        "start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (lookup_by_bucket(accumulate(batch_counts, initial=0)) + batch_in_bucket).alias(
            "batch_id"
        ),
        (index_in_bucket % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the upper bounds of at most ``buckets`` length buckets that minimise total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum padded token count for the ``j`` shortest
    lengths with the buckets allowed so far, and each pass allows one more bucket.
    """
    lengths = sorted(histogram)
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    cost = [length * count for length, count in zip([0, *lengths], cum_counts)]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, best_starts = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(best_starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    cost: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return, for each end index, the minimum cost with one more bucket and that bucket's start.

    Uses the convex hull trick: each start's cost is linear in the bucket's upper bound, so only the
    starts on the lower envelope of those lines are kept and the pass runs in linear time.
    """

    def total_cost(start: int, end: int) -> int:
        return cost[start] + lengths[end - 1] * (cum_counts[end] - cum_counts[start])

    def is_dominated(first: int, middle: int, last: int) -> bool:
        rise = cost[last] - cost[first]
        run = cum_counts[last] - cum_counts[first]
        return (cost[middle] - cost[first]) * run >= rise * (
            cum_counts[middle] - cum_counts[first]
        )

    hull, new_cost, best_starts = deque([0]), [0], [0]
    for end in range(1, len(cum_counts)):
        while len(hull) > 1 and total_cost(hull[1], end) <= total_cost(hull[0], end):
            hull.popleft()
        new_cost.append(total_cost(hull[0], end))
        best_starts.append(hull[0])
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return new_cost, best_starts


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int, seed: int
) -> DataFrame:
    """Split documents into sequences. Duplicates get distinct hashes, so the shuffle spreads them."""
    lengths_df = docs.select(
        "doc_id", greatest(length.cast("long"), lit(0)).alias("length")
    )
    numbered_df = number_duplicates(lengths_df)
    start_expr = (
        f"explode(sequence(0L, greatest(length - 1, 0), {max_length})) AS start"
    )
    return numbered_df.selectExpr("*", start_expr).selectExpr(
        "doc_id",
        "start",
        f"least(length - start, {max_length}) AS n_tokens",
        f"xxhash64({seed}, doc_id, length, copy, start) AS draw",
    )
