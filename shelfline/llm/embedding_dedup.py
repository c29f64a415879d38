"""Near-duplicate detection for embeddings using cross-polytope LSH and exact cosine verification.

Each vector probes a few buckets per hash table and is compared with every other vector that probes
one of them. The first pass shuffles only a compact sketch. The full vector is then shuffled to the
buckets where its sketch found a candidate match, and cosine similarity is verified there. A task
emits a count and one edge per vector rather than every pair, and counts a pair only in the first
bucket where the two collide.

Three optimisations keep very large duplicate groups cheap. Identical vectors are deduplicated into
one node up front. Vectors within half the threshold angle of a common centroid form a clique, by
the triangle inequality, and are counted without being compared. Any bucket that is still oversized
is split across tasks.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from shelfline.llm.batches import to_padded_matrix, iter_group_aligned_batches
from shelfline.llm.columns import is_finite_vector
from shelfline.llm.components import union_roots, label_connected_components
from shelfline.llm.cross_polytope import (
    CrossPolytopeHash,
    padded_width,
    shared_bucket_mask,
    tune_hash,
    normalize_rows,
    choose_hash_origin,
)
from shelfline.llm.sign_sketch import (
    unpack_signs,
    sign_product_threshold,
    compute_sketches,
)
from shelfline.operators.layout import materialize_and_broadcast_if_small
from shelfline.operators.skew import salted_join
from shelfline.sources.scratch import materialize

# Centroids and the hash origin come from a sample. Groups without a centroid are compared pairwise.
_CENTROID_SAMPLE_SIZE = 1024
_MIN_CENTROID_SUPPORT = 8
_NO_CLIQUE = -1

# Fraction of the false-negative budget given to the sketch filter; the hash tables get the rest.
_SKETCH_MISS_FRACTION = 0.05

_COMPONENTS_PER_CHUNK = 1 << 18
_BUCKET_KEYS = ["scope", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.995,
    probes: int = 4,
    bucket_rows: int = 64,
    part_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id`` and ``embedding`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine`` and
    they have the same value in the column ``within``. Hash keys grow with the data so that a bucket
    holds about ``bucket_rows`` vectors, and tables are added until a pair exactly at the threshold
    is found with probability ``recall``. A task compares at most two parts of about ``part_rows``
    vectors at a time.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or
    has a null ``within``. Shorter vectors are zero-padded. Duplicate rows link to each other, and
    ``component_id`` is null only if every id in the component is null.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    scope = col(within).cast("string") if within else lit("")
    is_valid_vector = is_finite_vector("embedding") & exists(
        "embedding", lambda value: value != 0
    )
    is_valid = is_valid_vector & scope.isNotNull()
    hash_cols = (
        xxhash64(lit(salt), is_valid, scope, "embedding").alias(salt) for salt in "ab"
    )
    digest = struct(*hash_cols).alias("digest")
    valid_df = embeddings.filter(is_valid).select(
        "vec_id", "embedding", scope.alias("scope"), digest
    )
    scope_stats = valid_df.groupBy("scope").agg(
        count("*").alias("rows"), F.max(size("embedding")).alias("dimensions")
    )
    max_scope_rows, dimensions = scope_stats.agg(
        F.max("rows"), F.max("dimensions")
    ).first()
    num_buckets = -(-(max_scope_rows or 1) // bucket_rows)
    sketch_miss_rate = (1 - recall) * _SKETCH_MISS_FRACTION
    sample_df = valid_df.orderBy(xxhash64("vec_id", "digest")).limit(
        _CENTROID_SAMPLE_SIZE
    )
    width = padded_width(dimensions or 1)
    sample = _to_unit_vectors(
        sample_df.select("embedding").toArrow()["embedding"], width
    )
    origin, centred_cosine = choose_hash_origin(sample, min_cosine)
    lsh = tune_hash(
        width, num_buckets, centred_cosine, recall + sketch_miss_rate, probes, seed
    )

    centroids = _find_centroids(sample, min_cosine)
    nodes = materialize(
        _build_hashed_nodes(valid_df, lsh, origin, centroids, min_cosine), as_table=True
    )
    tiles = _tiles(nodes, lsh.probes, part_rows)
    candidates = _filter_candidates_by_sketch(
        tiles, sign_product_threshold(centred_cosine, sketch_miss_rate)
    )
    vectors = nodes.select("node", "copies", "clique", "keys", "embedding")
    verified = _partition_by_tile(
        vectors.join(materialize_and_broadcast_if_small(candidates), "node")
    ).mapInArrow(
        lambda batches: _verify_candidates(batches, lsh, min_cosine),
        "node long, links long, root long",
    )
    edges = materialize(verified.union(_clique_links(nodes)), as_table=True)

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_connected_components(
        nodes, edges.selectExpr("root AS a", "node AS b")
    )
    node_results = nodes.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    node_results = node_results.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    row_results = salted_join(
        embeddings.select("vec_id", digest),
        materialize(node_results, as_table=True),
        ["digest"],
        "left",
    )
    return row_results.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    return normalize_rows(to_padded_matrix(vectors, width, np.float64))


def _find_centroids(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return unit centroids of the near-duplicate groups large enough to appear in the sample."""
    is_similar = vectors @ vectors.T >= min_cosine
    centroids = []
    while (support := is_similar.sum(axis=1)).max(initial=0) >= _MIN_CENTROID_SUPPORT:
        members = is_similar[support.argmax()].copy()
        centroids.append(vectors[members].mean(axis=0))
        is_similar[:, members] = False
    return normalize_rows(np.reshape(centroids, (-1, vectors.shape[1])))


def _build_hashed_nodes(
    valid_df: DataFrame,
    lsh: CrossPolytopeHash,
    origin: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
) -> DataFrame:
    """Deduplicate vectors per scope into nodes with ``copies``, ``keys``, a sketch and a clique."""
    half_angle_cosine = sqrt((1 + min_cosine) / 2) + 1e-9
    chunk_rows = max(_COMPONENTS_PER_CHUNK // lsh.width, 1)

    def hash_chunk(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, lsh.width)
        centred = unit_vectors - origin
        keys = lsh.buckets(centred)
        key_lists = pa.FixedSizeListArray.from_arrays(keys.ravel(), keys[0].size)
        in_clique = unit_vectors @ centroids.T >= half_angle_cosine
        cliques = np.where(in_clique, np.arange(len(centroids)), _NO_CLIQUE)
        columns = {
            "keys": key_lists.cast(pa.list_(pa.int64())),
            "sketch": compute_sketches(
                centred, np.random.default_rng([lsh.seed, lsh.tables])
            ),
            "clique": cliques.max(axis=1, initial=_NO_CLIQUE),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf("keys array<long>, sketch binary, clique long")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), chunk_rows)
        return pa.concat_arrays(
            [hash_chunk(vectors[start : start + chunk_rows]) for start in starts]
        )

    distinct_df = valid_df.groupBy("digest", "scope", "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = distinct_df.withColumn("node", monotonically_increasing_id())
    return nodes.withColumn("placed", hash_vectors("embedding")).select(
        *nodes.columns, "placed.*"
    )


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("scope", "clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    joined = members.join(
        materialize_and_broadcast_if_small(cliques), ["scope", "clique"]
    )
    return joined.selectExpr("node", "size - copies AS links", "root")


def _tiles(nodes: DataFrame, probes: int, part_rows: int) -> DataFrame:
    """Replicate each node to its tiles, where a tile is a pair of bucket parts ``low``, ``high``.

    A normal bucket has a single part. In an oversized bucket, the largest clique fills the last
    parts, which are paired with the other parts but not with each other.
    """
    assignments = nodes.selectExpr(
        "*", "posexplode(keys) AS (probe, bucket)"
    ).withColumn("table", expr(f"probe div {probes}"))
    clique_size_expr = f"if(clique = {_NO_CLIQUE}, 0, count)"
    counts_by_bucket = (
        assignments.groupBy(*_BUCKET_KEYS, "clique").count().groupBy(*_BUCKET_KEYS)
    )
    oversized = counts_by_bucket.agg(
        F.sum("count").alias("size"),
        expr(f"max(struct({clique_size_expr} AS size, clique))").alias("core"),
    ).filter(f"size > {part_rows}")
    split_plans = oversized.selectExpr(
        *_BUCKET_KEYS,
        f"nullif(core.clique, {_NO_CLIQUE}) AS core",
        f"ceil(core.size / {part_rows}) AS core_parts",
        f"ceil((size - core.size) / {part_rows}) AS other_parts",
    )
    joined = assignments.join(
        materialize_and_broadcast_if_small(split_plans), _BUCKET_KEYS, "left"
    )
    joined = joined.fillna({"core_parts": 0, "other_parts": 1}).filter(
        "other_parts > 0"
    )
    part_expr = """if(
        clique <=> core,
        other_parts + pmod(xxhash64(node), core_parts),
        pmod(xxhash64(node), other_parts)
    )"""
    partners_expr = "sequence(0, other_parts - 1 + if(clique <=> core, 0, core_parts))"
    return joined.selectExpr(
        "*", f"{part_expr} AS part", f"explode({partners_expr}) AS partner"
    ).select(
        *_BUCKET_KEYS,
        least("part", "partner").alias("low"),
        greatest("part", "partner").alias("high"),
        *("part", "node", "clique", "sketch"),
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node")


def _filter_candidates_by_sketch(tiles: DataFrame, min_dot_product: int) -> DataFrame:
    """Return the tile keys, ``part`` and ``node`` of rows with a similar sketch in their tile."""
    output_schema = tiles.select(*_TILE_KEYS, "part", "node").schema

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in iter_group_aligned_batches(batches, _TILE_KEYS):
            is_candidate = np.zeros(len(batch), bool)
            signs = unpack_signs(batch["sketch"])
            for tile, left, right in _iter_similar_pairs(
                batch, offsets, signs, min_dot_product
            ):
                is_candidate[tile][left] = is_candidate[tile][right] = True
            yield batch.select(output_schema.names).filter(is_candidate)

    return _partition_by_tile(tiles).mapInArrow(filter_batches, output_schema)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], lsh: CrossPolytopeHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify cosines and yield each linked node's link count and union-find ``root`` per tile."""
    for batch, offsets in iter_group_aligned_batches(batches, _TILE_KEYS):
        column_names = ("table", "bucket", "node", "copies")
        table, bucket, node, copies = (batch[name].to_numpy() for name in column_names)
        keys = np.asarray(batch["keys"].flatten()).reshape(len(batch), -1, lsh.probes)
        vectors = _to_unit_vectors(batch["embedding"], lsh.width)
        roots = np.arange(len(batch))
        links = np.zeros(len(batch), np.int64)

        for tile, left, right in _iter_similar_pairs(
            batch, offsets, vectors, min_cosine
        ):
            start = tile.start
            left, right = _deduplicate_pairs(
                left, right, keys[tile], table[start], bucket[start]
            )
            np.add.at(links[tile], left, copies[tile][right])
            np.add.at(links[tile], right, copies[tile][left])
            roots[tile] = start + union_roots(np.arange(tile.stop - start), left, right)
        yield pa.record_batch(
            {"node": node, "links": links, "root": node[roots]}
        ).filter(links > 0)


def _iter_similar_pairs(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    vectors: np.ndarray,
    min_dot_product: float,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's slice and the tile-local indices of pairs that reach ``min_dot_product``.

    Pairs within one clique and pairs that belong to another tile are skipped.
    """
    low, high, part, clique = (
        batch[name].to_numpy() for name in ("low", "high", "part", "clique")
    )
    for tile in map(slice, offsets, offsets[1:]):
        left, right = np.nonzero(vectors[tile] @ vectors[tile].T >= min_dot_product)
        parts, cliques = part[tile], clique[tile]
        mask = (left < right) & (
            (cliques[left] != cliques[right]) | (cliques[left] == _NO_CLIQUE)
        )
        if low[tile.start] != high[tile.start]:
            mask &= parts[left] != parts[right]
        if mask.any():
            yield tile, left[mask], right[mask]


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, keys: np.ndarray, table: int, bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in an earlier table or in a lower bucket of this table."""
    for earlier_table in range(table):
        is_new = ~shared_bucket_mask(
            keys[left, earlier_table], keys[right, earlier_table]
        ).any(axis=1)
        left, right = left[is_new], right[is_new]
    probes = keys[left, table]
    is_new = ~(shared_bucket_mask(probes, keys[right, table]) & (probes < bucket)).any(
        axis=1
    )
    return left[is_new], right[is_new]
