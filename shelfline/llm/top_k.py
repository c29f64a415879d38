"""Exact top-k maximum inner product search over buckets of vectors with similar norms.

This follows Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix
product" (2015). To beat a query's current k-th best score, a candidate needs a cosine similarity of
at least that score divided by the product of the two norms. If this threshold exceeds 1, the bucket
is skipped; whole blocks are pruned the same way before any vector is shuffled to them. Otherwise,
``bucket_search`` prunes by norm or by coordinates.
"""

from bisect import bisect_right
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    from_json,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.llm.bucket_search import NO_SCORE, SCORE_TOLERANCE, search_block
from shelfline.llm.columns import is_finite_vector, long_array
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.picks import top_per_key
from shelfline.sources.scratch import materialize


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    quantized = transform(vector, lambda value: floor(value.cast("double") * scale))
    return when(is_finite_vector(vector), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 32_768,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``, e.g. from :func:`quantize`. Ties go to
    the lower id. A task holds at most ``block_rows`` vectors from each input, and neither is
    broadcast. The candidate block with the largest norms is searched first; its scores give each
    query a lower bound that prunes blocks whose norms are too small.

    Rows with a null id, a null vector or a null component are ignored. Vectors with fewer
    dimensions are zero-padded, and a zero vector scores 0. Duplicate rows count once; different
    queries with the same id share one ranking. Scores are exact, but saturate at the 64-bit limits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    query_df, query_count = materialize_and_count(
        _distinct_with_norms(queries), as_table=True
    )
    candidate_df, candidate_count = materialize_and_count(
        _distinct_with_norms(candidates), as_table=True
    )
    num_query_blocks = max(ceil(query_count / block_rows), 1)
    block_size = min(block_rows, max(ceil(candidate_count / parallelism), bucket_rows))

    ranked = with_prefix_sums(candidate_df, [desc("length"), "vec_id"], place=lit(1))
    candidate_df = materialize(
        ranked.withColumn("block", expr(f"place div {block_size}")), as_table=True
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_block(query_block, candidate_block, k, skip_own_id, bucket_rows)

    def find_top_k(
        tiled_queries: DataFrame,
        tiled_candidates: DataFrame,
        previous: DataFrame | None = None,
    ) -> DataFrame:
        tile_keys = ["query_block", "block"]
        tiles = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_candidates.groupBy(*tile_keys)
        )
        matches = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        matches = matches if previous is None else matches.union(previous.drop("place"))
        return top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)

    query_block_expr = f"pmod(xxhash64(vec_id), {num_query_blocks}) AS query_block"
    unbounded = query_df.selectExpr("*", query_block_expr, "0L AS block").withColumn(
        "bar", lit(NO_SCORE)
    )
    first_block = candidate_df.filter("block = 0").withColumn(
        "query_block", _explode_range(0, lit(num_query_blocks))
    )
    top_k = materialize(find_top_k(unbounded, first_block), as_table=True)
    if candidate_count > block_size:
        thresholds = top_k.filter(f"place = {k}").selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        bounded = query_df.join(thresholds, "vec_id", "left")
        top_k = find_top_k(
            *_hopeful_tiles(bounded, candidate_df.filter("block > 0"), block_rows),
            top_k,
        )
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _hopeful_tiles(
    queries: DataFrame, later: DataFrame, block_rows: int
) -> list[DataFrame]:
    """Replicate queries and candidates only to the tiles where they can affect the result.

    Queries are blocked by the minimum candidate norm they require. Only one norm per block on each
    side is collected to the driver, which is enough to determine the block pairs to search.
    """
    required_norm = try_divide("bar", col("length") * (1 + SCORE_TOLERANCE))
    with_required_norm = queries.withColumn("needed", zeroifnull(required_norm))
    ranked = with_prefix_sums(with_required_norm, ["needed", "vec_id"], place=lit(1))
    blocked = ranked.withColumn("query_block", expr(f"place div {block_rows}"))
    min_required_norms = sorted(
        row[1] for row in blocked.groupBy("query_block").min("needed").collect()
    )
    max_norms = [
        row[1] for row in sorted(later.groupBy("block").max("length").collect())
    ]

    max_norms_col = from_json(lit(str(max_norms)), "array<double>")
    num_blocks = 1 + size(F.filter(max_norms_col, lambda norm: norm >= col("needed")))
    num_query_blocks = long_array(
        bisect_right(min_required_norms, norm) for norm in max_norms
    )[col("block") - 1]
    bounded = blocked.withColumn("bar", coalesce("bar", lit(NO_SCORE)))
    return [
        bounded.withColumn("block", _explode_range(1, num_blocks)),
        later.withColumn("query_block", _explode_range(0, num_query_blocks)),
    ]


def _explode_range(first: int, after: Column) -> Column:
    return explode(when(after > first, sequence(lit(first).cast("long"), after - 1)))


def _distinct_with_norms(vectors: DataFrame) -> DataFrame:
    if not vectors.schema["embedding"].dataType.simpleString().endswith("int>"):
        raise TypeError(
            "the search is exact on integers only: quantize the embeddings first"
        )
    valid = vectors.filter(col("vec_id").isNotNull() & is_finite_vector("embedding"))
    distinct = valid.select(col("vec_id").cast("long"), "embedding").distinct()
    squared_norm_expr = (
        "aggregate(embedding, 0D, (total, value) -> total + double(value) * value)"
    )
    return distinct.withColumn("length", sqrt(expr(squared_norm_expr)))
