import numpy as np
import pytest

from shelfline.llm import embedding_dedup
from shelfline.llm.cross_polytope import (
    rotate,
    shared_bucket_mask,
    tune_hash,
    normalize_rows,
)
from shelfline.llm.embedding_dedup import group_similar_vectors
from shelfline.llm.queries import embedding_duplicates
from shelfline.llm.sign_sketch import (
    unpack_signs,
    sign_product_threshold,
    compute_sketches,
)
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    vectors, noise = normalize_rows(vectors), rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def run_grouping(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> list[tuple]:
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    return values(group_similar_vectors(df, within="label", **options), *RESULT_COLUMNS)


def test_rotation_is_orthogonal_and_spreads_basis_vectors():
    rotated = rotate(np.eye(64), np.random.default_rng(0))
    assert np.allclose(rotated @ rotated.T, np.eye(64)) and np.abs(rotated).max() < 0.6


@pytest.mark.parametrize("buckets", [1, 10**4, 10**8])
def test_tuned_hash_maintains_recall_at_any_bucket_count(buckets):
    rng = np.random.default_rng(5)
    bases = rng.normal(size=(3000, 64)) * (rng.random((3000, 64)) < 0.2) + 1e-3
    lsh = tune_hash(64, buckets, 0.93, recall=0.99, probes=4, seed=0)
    a = lsh.buckets(bases)
    b = lsh.buckets(make_vectors_at_cosine(rng, bases, 0.93))
    assert shared_bucket_mask(a, b).any(axis=(1, 2)).mean() > 0.975
    assert 2**lsh.bits >= buckets and a.max() < 2**lsh.bits
    assert (
        lsh.tables < tune_hash(64, buckets, 0.93, recall=0.99, probes=1, seed=0).tables
    )


@pytest.mark.parametrize("width", [32, 64, 1024])
def test_sketch_filter_accepts_similar_pairs_and_rejects_dissimilar_ones(width):
    rng = np.random.default_rng(6)
    bases = rng.normal(size=(3000, width)) * (rng.random((3000, width)) < 0.2) + 1e-3

    def pass_rate(cosine: float) -> float:
        pair = (bases, make_vectors_at_cosine(rng, bases, cosine))
        a, b = (
            unpack_signs(compute_sketches(vectors, np.random.default_rng(0)))
            for vectors in pair
        )
        return (
            (a * b).sum(axis=1) >= sign_product_threshold(0.93, miss_chance=0.005)
        ).mean()

    standard_error = np.sqrt(0.005 / len(bases))
    assert pass_rate(0.93) >= 0.995 - 3 * standard_error and pass_rate(0.3) < 0.001


def test_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    bases = rng.normal(size=(1500, 64))
    cosines = np.repeat([0.93001, 0.92999, 0.999], 500)[:, None]
    labels = np.r_[np.zeros(2500, int), np.ones(500, int)]
    actual = run_grouping(
        spark, np.vstack([bases, make_vectors_at_cosine(rng, bases, cosines)]), labels
    )
    link_counts = np.array([row[1] for row in actual]).reshape(2, 3, 500)
    assert (
        link_counts[:, 0].mean() > 0.98
        and link_counts.max() == 1
        and not link_counts[:, 1:].any()
    )


@pytest.mark.parametrize("part_rows", [512, 40])
def test_dense_clusters_and_chains_match_brute_force(
    spark, as_if_large, settings, part_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = np.random.default_rng(2)
    centre = np.tile(rng.normal(size=48), (150, 1))
    chain = [rng.normal(size=(1, 48))]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    tight = make_vectors_at_cosine(rng, centre, 0.998)
    loose = make_vectors_at_cosine(rng, centre, 0.96)
    vectors = np.vstack(
        [centre, tight, loose, 3 * centre[:2], *chain, rng.normal(size=(200, 48))]
    )
    vectors, labels = rng.permutation(vectors), (
        rng.random(len(vectors)) < 0.05
    ).astype(int)
    actual = run_grouping(spark, vectors, labels, recall=1 - 1e-7, part_rows=part_rows)
    assert actual == brute_force(vectors, labels)


def test_anisotropic_vectors_cause_no_bucket_skew_or_recall_loss(spark, monkeypatch):
    rng = np.random.default_rng(3)
    bases = make_vectors_at_cosine(rng, np.ones((10_000, 64)), np.sqrt(0.7))
    vectors = np.vstack([bases, make_vectors_at_cosine(rng, bases[:500], 0.93001)])
    original_tiles = embedding_dedup._tiles
    captured_tiles = []

    def capture_tiles(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(embedding_dedup, "_tiles", capture_tiles)
    actual = run_grouping(spark, vectors, np.zeros(len(vectors), int))
    assert np.mean([row[2] == row[0] - 10_000 for row in actual[10_000:]]) > 0.97
    assert captured_tiles[0].count() < 24 * len(vectors)


def test_query_finds_injected_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(4)
    bases = rng.normal(size=(100, 64))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(rng, bases, 0.99),
            make_vectors_at_cosine(rng, bases, 0.8),
        ]
    )
    labels = (np.arange(300) % 7 == 0).astype(int)
    df = table(
        spark, EMBEDDING_SCHEMA, zip(range(300), vectors.tolist(), labels.tolist())
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = values(embedding_duplicates(spark, str(tmp_path)), *RESULT_COLUMNS)
    assert (
        actual == brute_force(vectors, labels) and sum(row[1] for row in actual) > 100
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(8, [1.0], None), (9, [1.0], None)]
    singletons = sorted((row[0], 0, row[0], True) for row in rows)
    rows += [
        (1, [1.0], 1),
        (1, [1.0], 1),
        (2, [1e300, 0.0], 1),
        (None, [1e-300, 0.0, 0.0], 1),
    ]
    embeddings = with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    linked = [(None, 3, 1, False), (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False)]
    assert (
        values(group_similar_vectors(embeddings, within="label"), *RESULT_COLUMNS)
        == linked + singletons
    )
    assert group_similar_vectors(table(spark, EMBEDDING_SCHEMA, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert values(
        embedding_duplicates(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force(vectors, labels)
