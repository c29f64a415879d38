"""Exact top-k inner product search over one task's block, scanned in buckets by descending norm.

Two upper bounds prune candidate pairs. The norm bound requires a vector's norm to be large enough
to reach the query's score threshold. The projection bound requires the inner product over a few
axes, plus the product of the residual norms, to reach it. These are the block's principal axes,
which capture most of its vectors' norm. Each bucket tests the projection bound on a sample of
queries and applies it only if the estimated savings exceed its cost.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import to_padded_matrix

NO_SCORE = -(1 << 63)
_HIGHEST_SCORE = (1 << 63) - 1

# Bounds are relaxed by this tolerance so that rounding errors never prune a tie.
SCORE_TOLERANCE = 1e-6

_QUERY_BATCH_SIZE = 512
_SAMPLE_QUERIES = 16
_PCA_SAMPLE_SIZE = 512

# Ratio of embedding dimensions to projected dimensions.
_DIM_REDUCTION_RATIO = 4

# Approximate cost of scoring one pair individually, relative to one pair in a matrix product.
_SINGLE_PAIR_COST = 16


class Vectors(NamedTuple):
    """Integer vectors (``values``) with their L2 norms (``lengths``) and projections (``focus``).

    Each row of ``focus`` holds the projected coordinates followed by the residual norm.
    """

    values: np.ndarray
    lengths: np.ndarray
    focus: np.ndarray

    @classmethod
    def along(cls, axes: np.ndarray, values: np.ndarray) -> "Vectors":
        """Build an instance by projecting ``values`` onto orthonormal ``axes``."""
        norms = np.linalg.norm(values, axis=1)
        coordinates = values @ axes.T
        residual_norms = np.sqrt(
            np.maximum(norms**2 - np.square(coordinates).sum(axis=1), 0)
        )
        return cls(values, norms, np.c_[coordinates, residual_norms])

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors selected by ``indices``."""
        return Vectors(*(field[indices] for field in self))


def compute_principal_axes(values: np.ndarray) -> np.ndarray:
    """Compute principal axes from an evenly spaced sample. The choice does not affect exactness."""
    sample = values[:: len(values) // _PCA_SAMPLE_SIZE + 1].astype(float)
    unit_vectors = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1)
    return np.linalg.svd(unit_vectors, full_matrices=False)[2][
        : -(-values.shape[1] // _DIM_REDUCTION_RATIO)
    ]


def search_block(
    query_table: pa.Table, block: pa.Table, k: int, skip_own_id: bool, bucket_rows: int
) -> pa.Table:
    """Return each query's top ``k`` matches in the block that meet its score threshold (``bar``)."""
    results = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(block):
        block = block.sort_by("place")
        max_dims = (
            pc.max(pc.list_value_length(table["embedding"]))
            for table in (query_table, block)
        )
        width = max(dim.as_py() or 1 for dim in max_dims)
        values = to_padded_matrix(block["embedding"], width, np.int64)
        ids = block["vec_id"].to_numpy()
        vectors = Vectors.along(axes := compute_principal_axes(values), values)
        for batch in query_table.to_batches(_QUERY_BATCH_SIZE):
            queries = Vectors.along(
                axes, to_padded_matrix(batch["embedding"], width, np.int64)
            )
            query_ids = batch["vec_id"].to_numpy()
            thresholds = batch["bar"].to_numpy().copy()
            hits = results[0]
            for bucket in (
                slice(start, start + bucket_rows)
                for start in range(0, len(ids), bucket_rows)
            ):
                candidate_mask = compute_candidate_mask(
                    queries, thresholds, vectors.take(bucket)
                )
                if skip_own_id:
                    candidate_mask &= query_ids[:, None] != ids[bucket]
                query_idx, vector_idx, scores = _verify_candidates(
                    queries.values, values[bucket], candidate_mask, thresholds, k
                )
                hits = _keep_top_k(
                    np.hstack([hits, [query_idx, ids[bucket][vector_idx], scores]]),
                    thresholds,
                    k,
                )
            results.append([query_ids[hits[0]], hits[1], hits[2]])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def compute_candidate_mask(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a mask of the (query, vector) pairs whose inner product could reach the threshold."""
    max_norm = bucket.lengths.max()
    max_scores = queries.lengths * max_norm
    zero_norm_fallback = np.where(thresholds > 0, np.inf, -np.inf)
    min_cosine = (
        np.divide(thresholds, max_scores, out=zero_norm_fallback, where=max_scores > 0)
        - SCORE_TOLERANCE
    )
    candidate_mask = bucket.lengths / max(max_norm, 1) >= min_cosine[:, None]

    def check_projection_bound(rows: np.ndarray) -> np.ndarray:
        return (
            queries.focus[rows] @ bucket.focus.T
            >= (min_cosine[rows] * max_scores[rows])[:, None]
        )

    undecided_rows = np.flatnonzero((min_cosine > -1) & (min_cosine <= 1))
    sample_rows = undecided_rows[:: len(undecided_rows) // _SAMPLE_QUERIES + 1]
    bound_cost = (
        candidate_mask[sample_rows].size
        * bucket.focus.shape[1]
        / bucket.values.shape[1]
    )
    if bound_cost + _estimate_scoring_cost(
        check_projection_bound(sample_rows)
    ) < _estimate_scoring_cost(candidate_mask[sample_rows]):
        candidate_mask[undecided_rows] = check_projection_bound(undecided_rows)
    return candidate_mask


def exact_products(
    queries: np.ndarray, vectors: np.ndarray, pairwise: bool
) -> np.ndarray:
    """Compute exact inner products, row by row if ``pairwise`` and for all pairs otherwise.

    Uses doubles where possible, as they are much faster and exact while all sums are below 2**53.
    """

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=1) if pairwise else left @ right.T

    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 1 << 52:
        return multiply(left, right).astype(np.int64)
    bigint_products = multiply(queries.astype(object), vectors.astype(object))
    return np.clip(bigint_products, -_HIGHEST_SCORE, _HIGHEST_SCORE).astype(np.int64)


def _estimate_scoring_cost(candidate_mask: np.ndarray) -> int:
    """Return the lower cost of scoring candidates individually or as one dense matrix product."""
    dense_cost = np.count_nonzero(candidate_mask.any(axis=1)) * np.count_nonzero(
        candidate_mask.any(axis=0)
    )
    return min(np.count_nonzero(candidate_mask) * _SINGLE_PAIR_COST, dense_cost)


def _verify_candidates(
    queries: np.ndarray,
    bucket: np.ndarray,
    candidate_mask: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score the candidates and return those meeting the threshold, or at least each query's top ``k``."""
    rows = np.flatnonzero(candidate_mask.any(axis=1))
    columns = np.flatnonzero(candidate_mask.any(axis=0))
    if np.count_nonzero(candidate_mask) * _SINGLE_PAIR_COST < len(rows) * len(columns):
        row_idx, col_idx = np.nonzero(candidate_mask)
        scores = exact_products(queries[row_idx], bucket[col_idx], pairwise=True)
        is_hit = scores >= thresholds[row_idx]
        return row_idx[is_hit], col_idx[is_hit], scores[is_hit]

    scores = exact_products(queries[rows], bucket[columns], pairwise=False)
    is_hit = candidate_mask[rows][:, columns] & (scores >= thresholds[rows, None])
    if len(rows_over_k := np.flatnonzero(np.count_nonzero(is_hit, axis=1) > k)):
        masked_scores = np.where(is_hit[rows_over_k], scores[rows_over_k], NO_SCORE)
        is_hit[rows_over_k] &= (
            masked_scores >= np.partition(masked_scores, -k, axis=1)[:, -k, None]
        )
    row_idx, col_idx = np.nonzero(is_hit)
    return rows[row_idx], columns[col_idx], scores[row_idx, col_idx]


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query, where each column of ``hits`` is (query, id, score).

    For queries with at least ``k`` hits, raises ``thresholds`` in place to the k-th best score.
    """
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    query_idx, _, kth_scores = hits[:, ranks == k - 1]
    thresholds[query_idx] = kth_scores
    return hits[:, ranks < k]
