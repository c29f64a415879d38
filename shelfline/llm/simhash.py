"""Near-duplicate detection with SimHash and pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. Each task builds a table of distances to many pivots, prunes
pairs whose lower bound exceeds the limit, and computes the exact distance of the remaining pairs.

A table of all fingerprints would not fit in one task, so they are first partitioned into
overlapping cells of bounded size such that every close pair shares a cell. No match is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lower, lpad, struct

from shelfline.llm.batches import map_texts, iter_group_aligned_batches
from shelfline.llm.components import union_roots, label_connected_components
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.layout import (
    materialize_and_broadcast_if_small,
    broadcast_if_within,
)
from shelfline.operators.picks import first_per_key
from shelfline.operators.skew import salted_join
from shelfline.sources.scratch import materialize

HASH_SEED = 42
NUM_PIVOTS = 32
MAX_CELL_ROWS = 4096

_SHINGLE_CHUNK_SIZE = 1 << 16

# The first split targets cells this many times smaller than the limit, so that only clusters of
# near duplicates need another split.
_HEADROOM = 8


def iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all word shingles in a UTF-8 text in chunks, including duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A non-blank text with fewer
    than ``shingle_words`` words produces a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_CHUNK_SIZE), np.uint64)):
        yield chunk


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text, or 0 if it has no shingles.

    A bit is set if it is set in more than half of the hashes from :func:`iter_shingle_hashes`.
    """

    def fingerprint_text(content: bytes) -> bytes:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for hashes in iter_shingle_hashes(content, shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(b"".join(map(fingerprint_text, contents)), np.int64)
        )

    return map_texts(text, fingerprint_batch, "long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and the lowest id in its connected component.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits. Null and blank
    texts have fingerprint 0 and are linked like any other. Every input row is returned, including
    duplicates and null ids; ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints_df, components = _fingerprint_and_link(
        docs, shingle_words, max_distance
    )
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return salted_join(fingerprints_df, components, ["node"]).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each group of :func:`group_near_duplicates`.

    Rows are dropped with an anti join on id, so texts are not shuffled if there are few ids to
    drop. Only rows with a non-unique id are fingerprinted again, and ties are broken by text.
    """
    fingerprints_df, components = _fingerprint_and_link(
        docs, shingle_words, max_distance
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    by_id = salted_join(fingerprints_df, components, ["node"]).groupBy(
        col("doc_id").alias("id")
    )
    id_stats = by_id.agg(
        F.count("*").alias("rows"), bool_or(is_canonical).alias("leads")
    )
    duplicate_ids = materialize_and_broadcast_if_small(
        id_stats.filter("rows > 1 OR NOT leads")
    )

    wrapped_df = docs.select("doc_id", struct("*").alias("row"))
    same_id = col("doc_id").eqNullSafe(col("id"))
    deduped_df = wrapped_df.join(duplicate_ids, same_id, "left_anti").select("row")
    if not (ambiguous_ids := duplicate_ids.filter("leads")).isEmpty():
        ambiguous_df = wrapped_df.join(ambiguous_ids, same_id, "left_semi")
        nodes = ambiguous_df.withColumn("node", simhash("row.text", shingle_words))
        candidates_df = nodes.join(components, "node").filter(is_canonical)
        order_by = ["row.text", col("row").cast("string")]
        deduped_df = deduped_df.union(
            first_per_key(candidates_df, ["group"], order_by).select("row")
        )
    return deduped_df.select("row.*")


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 3, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each connected component of the distinct ``node`` fingerprints.

    Each cell emits at most one edge per fingerprint, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("fingerprints have 64 bits")
    pivots = np.random.default_rng(HASH_SEED).integers(
        0, 1 << 64, NUM_PIVOTS, np.uint64
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in iter_group_aligned_batches(batches, ["mask", "bits"]):
            members = batch["node"].to_numpy()
            roots = np.arange(len(members))
            for left, right in iter_close_pairs(
                members.view(np.uint64), offsets, pivots, max_distance
            ):
                roots = union_roots(roots, left, right)
            has_edge = members != members[roots]
            yield pa.record_batch(
                {"a": members[roots][has_edge], "b": members[has_edge]}
            )

    cells = _partition_into_cells(nodes, max_distance, max_cell_rows).repartition(
        "mask", "bits"
    )
    return cells.sortWithinPartitions("mask", "bits", "node").mapInArrow(
        find_edges, "a long, b long"
    )


def iter_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``max_distance`` in each cell delimited by ``offsets``.

    Each cell is sorted by distance to the first pivot, so a row's candidates lie in a window after
    it. Each step compares every row with the next candidate in its window.
    """
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    sort_key = (
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * 128 + distances[0]
    )
    order = np.argsort(sort_key, kind="stable")
    distances = distances.take(order, axis=1)
    sort_key = sort_key[order]
    window_sizes = np.searchsorted(
        sort_key, sort_key + max_distance, "right"
    ) - np.arange(len(order))
    for step in range(1, window_sizes.max()):
        is_active = window_sizes > step
        start = is_active.argmax()
        end = len(order) - is_active[::-1].argmax()
        lower_bounds = np.abs(
            distances[:, start:end] - distances[:, start + step : end + step]
        ).max(axis=0)
        candidates = start + np.flatnonzero(
            (lower_bounds <= max_distance) & is_active[start:end]
        )
        left = order[candidates]
        right = order[candidates + step]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        if is_close.any():
            yield left[is_close], right[is_close]


def _fingerprint_and_link(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint as ``node``, and each node's ``group`` and ``component_id``."""
    hashed_df = docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    fingerprints_df = materialize(hashed_df, as_table=True)
    nodes = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id")),
        as_table=True,
    )
    labels_df = label_connected_components(
        nodes, link_fingerprints(nodes, max_distance)
    )
    components = nodes.join(labels_df, "node", "left").selectExpr(
        "node",
        "coalesce(group, node) AS group",
        "coalesce(component_id, first_id) AS component_id",
    )
    return fingerprints_df, materialize(components, as_table=True)


def _partition_into_cells(
    nodes: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return one row per ``node`` and cell, where a cell is keyed by a ``mask`` and the masked ``bits``.

    All nodes start in one cell. A cell larger than ``max_cell_rows`` is split ``max_distance + 1``
    ways on disjoint sets of bits, so at least one split keeps any close pair together.
    """
    pending = nodes.selectExpr("node", "0L AS mask")
    completed = []
    while True:
        members = pending.selectExpr("mask", "node & mask AS bits", "node")
        cell_stats = members.groupBy("mask", "bits").agg(
            F.count("*").alias("size"),
            expr("bit_or(node) ^ bit_and(node)").alias("varying"),
        )
        oversized = cell_stats.filter(
            f"size > {max_cell_rows} AND bit_count(varying) > {max_distance}"
        )
        max_bits_sql = (
            "64"
            if completed
            else f"int(ceil(log2(size * {_HEADROOM} / {max_cell_rows})))"
        )
        splits = oversized.select(
            "mask", "bits", _extend_masks(max_distance + 1, max_bits_sql).alias("cuts")
        )
        cells_to_split, count = materialize_and_count(splits, as_table=True)
        if not count:
            return reduce(DataFrame.union, completed, members)
        cells_to_split = broadcast_if_within(cells_to_split, count)
        completed.append(members.join(cells_to_split, ["mask", "bits"], "left_anti"))
        subcells = members.join(cells_to_split, ["mask", "bits"]).selectExpr(
            "node", "explode(cuts) AS mask"
        )
        pending = materialize(subcells, as_table=True)


def _extend_masks(num_splits: int, max_bits_sql: str) -> Column:
    """Return one mask per split, extending the cell's mask by up to ``max_bits_sql`` varying bits."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    split_bits = f"filter(slice({varying_bits}, 1, {num_splits} * {max_bits_sql}), (bit, turn) -> turn % {num_splits} = way)"
    extended_mask = (
        f"aggregate({split_bits}, mask, (wider, bit) -> wider | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {num_splits - 1}), way -> {extended_mask})")
