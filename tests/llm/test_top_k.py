import numpy as np
import pyarrow as pa
import pytest

from shelfline.expected import load_expected_sql
from shelfline.llm import bucket_search, top_k
from shelfline.llm.bucket_search import (
    NO_SCORE,
    Vectors,
    compute_principal_axes,
    compute_candidate_mask,
)
from shelfline.llm.queries import inner_product_neighbours
from shelfline.llm.top_k import quantize, top_inner_products
from tests.expected import assert_matches_sql
from tests.llm.corpus import table, with_conflicting_columns
from tests.tables import values

VECTOR_SCHEMA = "vec_id long, embedding array<long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scores = {
            n: sum(map(int.__mul__, query, v)) for n, v in candidates if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


def clustered(draw, count: int, dimensions: int) -> np.ndarray:
    centres = draw.normal(size=(8, dimensions))
    directions = centres[draw.integers(0, 8, count)] + 0.1 * draw.normal(
        size=(count, dimensions)
    )
    return np.floor(directions * draw.lognormal(2, 0.7, (count, 1))).astype(np.int64)


def equally_long_near_a_subspace(draw, count: int, dimensions: int) -> np.ndarray:
    """Generate equal-norm vectors near a subspace, so only coordinate-based pruning applies."""
    vectors = draw.normal(size=(count, 6)) @ draw.normal(size=(6, dimensions))
    vectors += 0.3 * draw.normal(size=vectors.shape)
    return np.floor(500 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )


@pytest.mark.parametrize("cosine", [-0.5, 0, 0.6, 0.95, 1, 1.01])
def test_pruning_retains_all_pairs_that_meet_threshold(cosine):
    vectors = clustered(np.random.default_rng(0), 700, 6)
    queries, bucket = vectors[:100], vectors[50:]
    upper_bounds = (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(bucket, axis=1).max()
    )
    thresholds = np.round(cosine * upper_bounds).astype(np.int64)
    axes = compute_principal_axes(bucket)
    candidate_mask = compute_candidate_mask(
        Vectors.along(axes, queries), thresholds, Vectors.along(axes, bucket)
    )
    assert candidate_mask[queries @ bucket.T >= thresholds[:, None]].all()
    assert candidate_mask.mean() <= (1 if cosine <= 0 else 0.3 if cosine <= 1 else 0)


@pytest.mark.parametrize(("dimensions", "k"), [(2, 1), (3, 7), (32, 150)])
def test_blocked_search_matches_brute_force(spark, as_if_large, dimensions, k):
    rng = np.random.default_rng(k)
    vectors = clustered(rng, 900, dimensions)
    vectors[rng.random(900) < 0.33] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries = table(spark, VECTOR_SCHEMA, rows[::4])
    candidates = table(spark, VECTOR_SCHEMA, rows)
    result_df = top_inner_products(
        queries, candidates, k, block_rows=100, bucket_rows=16
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force(rows[::4], rows, k)


@pytest.mark.parametrize("make", [clustered, equally_long_near_a_subspace])
def test_pruning_skips_most_inner_products_for_structured_vectors(monkeypatch, make):
    vectors = make(np.random.default_rng(1), 20_000, 32)
    norm_ranks = np.argsort(np.argsort(-np.linalg.norm(vectors, axis=1)))
    block = pa.table(
        {"vec_id": range(20_000), "embedding": list(vectors), "place": norm_ranks}
    )
    queries = block[:200].append_column("bar", [[NO_SCORE] * 200])
    original_exact_products = bucket_search.exact_products
    products = []

    def spy_exact_products(*args, pairwise):
        products.append(original_exact_products(*args, pairwise))
        return products[-1]

    monkeypatch.setattr(bucket_search, "exact_products", spy_exact_products)
    result = bucket_search.search_block(queries, block, 5, False, bucket_rows=256)
    expected_scores = -np.sort(-vectors[:200] @ vectors.T)[:, :5]
    assert result["score"].to_pylist() == expected_scores.ravel().tolist()
    assert sum(scores.size for scores in products) < 200 * 20_000 / 4


def test_low_norm_candidates_are_pruned_before_shuffle(spark, monkeypatch):
    rows = [(n, [1000 - n if n < 20 else 1, n % 3]) for n in range(100)]
    original_plan_tiles = top_k._hopeful_tiles
    row_counts = []

    def spy_plan_tiles(*args):
        sides = original_plan_tiles(*args)
        row_counts.extend(side.count() for side in sides)
        return sides

    monkeypatch.setattr(top_k, "_hopeful_tiles", spy_plan_tiles)
    vectors = table(spark, VECTOR_SCHEMA, rows)
    result_df = top_inner_products(vectors, vectors, 2, block_rows=20, bucket_rows=20)
    assert values(result_df, *RESULT_COLUMNS) == brute_force(
        rows, rows, 2
    ) and row_counts == [0, 0]


def test_handles_nulls_duplicates_overflow_and_empty_input(spark):
    valid_rows = list(
        enumerate([[0, 0], [], [-5], [1, 2, 3], [2**31 + 1, 1], [2**31 + 3]], 1)
    )
    rows = [*valid_rows, *valid_rows, (7, None), (8, [1, None]), (None, [9, 9])]
    vectors = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result_df = top_inner_products(vectors, vectors, 9)
    assert values(result_df, *RESULT_COLUMNS) == brute_force(valid_rows, valid_rows, 9)

    overflow_df = table(spark, VECTOR_SCHEMA, [(1, [2**62, 2**62])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        top_inner_products(overflow_df, overflow_df, 1, skip_own_id=False).first().score
        == 2**63 - 1
    )
    assert top_inner_products(overflow_df, empty_df, 1).isEmpty()
    assert top_inner_products(empty_df, overflow_df, 1).isEmpty()


def test_float_embeddings_require_quantization_and_invalid_ones_become_null(spark):
    rows = [[0.5, -0.001], [float("nan")], [float("-inf")], [None], None]
    float_df = table(spark, "vec_id long, embedding array<float>", enumerate(rows))
    quantized = float_df.orderBy("vec_id").select(quantize("embedding", 64)).collect()
    assert [row[0] for row in quantized] == [[32, -1], None, None, None, None]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(float_df, float_df, 1)


def test_query_matches_expected_sql_on_sample_embeddings(spark, sample_dir):
    actual = inner_product_neighbours(spark, sample_dir).toArrow()
    assert_matches_sql(
        actual, load_expected_sql("inner_product_neighbours"), sample_dir
    )
