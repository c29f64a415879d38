"""The factorisation machine matches its definition and predicts quality on held-out rows."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import factorization
from shelfline.llm.byte_words import ALPHANUMERIC_BYTE_TABLE, split_words
from shelfline.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from shelfline.llm.quality import (
    NUM_FEATURES,
    QualityModel,
    filter_by_quality,
    quality,
    extract_quality_features,
    build_threshold_report,
    train_quality_model,
)
from shelfline.llm.queries import quality_scores
from shelfline.llm.text_shape import STATISTICS, compute_shape_statistics
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows

LABEL_SCHEMA = "doc_id long, quality int"
SYLLABLES = "ka lo mi ne su ta ri"


def generate_sample_text(seed: int) -> str:
    """Generate prose, or one of three kinds of low-quality text if `seed` is a multiple of 4."""
    rng = random.Random(seed)
    text = generate_text(rng, SYLLABLES, rng.randint(20, 200))
    low_quality = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:40]}.\n" * 20,
    ]
    return f"{text}." if seed % 4 else rng.choice(low_quality)


def pairwise_log_odds(machine: FactorizationMachine, indices, values) -> float:
    weights = machine.table[0]
    factors = machine.table[1:].T
    entries = list(zip(indices, values))
    interactions = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    return machine.bias + sum(weights[i] * x for i, x in entries) + interactions


def extract_features(texts: list[str]) -> SparseRows:
    return extract_quality_features(
        pa.array(texts), pa.array([[]] * len(texts), pa.list_(pa.int64()))
    )


def score_documents(docs, model) -> dict:
    return dict(docs.select("doc_id", quality(model)).collect())


@pytest.fixture(scope="module")
def random_machine() -> FactorizationMachine:
    return FactorizationMachine(
        0.3, np.random.default_rng(1).normal(0, 0.1, (4, NUM_FEATURES))
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, generate_sample_text(n)) for n in range(400)])


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (2, 7), (3, 1), (9999, 0)]
    return table(
        spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(200)] + edge_cases
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(
        docs, labels, {}, training=TrainingConfig(shard_values=5000)
    )


def test_scores_match_pairwise_reference(spark, model):
    texts = ["", "A b, a b!", generate_sample_text(4), generate_sample_text(5)]
    scores = score_documents(documents(spark, enumerate(texts)), model)
    for doc_id, text in enumerate(texts):
        log_odds = pairwise_log_odds(model.machine, *extract_features([text])[1:])
        assert scores[doc_id] == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_gradients_match_finite_differences(random_machine):
    rows = extract_features(["a b a", "", "C | d"])
    targets = np.array([1, 0.5, 0])

    def log_loss(params: np.ndarray) -> float:
        probs = random_machine._replace(table=params).chance(rows)
        return -np.mean(targets * np.log(probs) + (1 - targets) * np.log(1 - probs))

    _, active_features, gradients = random_machine.slopes(rows, targets)
    for row, column in np.ndindex(gradients.shape):
        perturbed = random_machine.table.copy()
        perturbed[row, active_features[column]] += 1e-6
        numerical_gradient = (
            log_loss(perturbed) - log_loss(random_machine.table)
        ) / 1e-6
        assert gradients[row, column] == pytest.approx(numerical_gradient, abs=1e-5)


def test_shape_statistics_match_hand_computed_values():
    texts = pa.array(["left out", "Go go 12.\n\nGo go 12.\nmenu |", ""])[1:]
    stats, empty_stats = compute_shape_statistics(
        texts, split_words(texts, ALPHANUMERIC_BYTE_TABLE)
    )
    expected = {
        **{
            "upper_case": 2 / 27,
            "digits": 4 / 27,
            "symbols": 1 / 27,
            "short_words": 6 / 7,
        },
        **{
            "repeated_words": 4 / 7,
            "top_word": 3 / 7,
            "repeated_pairs": 2 / 7,
            "stutters": 2 / 7,
        },
        **{"repeated_lines": 9 / 24, "finished_lines": 2 / 3},
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not empty_stats.any()


def test_filter_drops_low_quality_unlabelled_rows(docs, model):
    filtered_df = filter_by_quality(
        with_conflicting_columns(docs.filter("doc_id >= 200")), model
    )
    assert filtered_df.columns == with_conflicting_columns(docs).columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(200, 400) if n % 4
    ]


def test_training_is_invariant_to_partitioning_and_duplicates(docs, labels, model):
    duplicated_df = with_conflicting_columns(docs.union(docs).repartition(7))
    retrained = train_quality_model(
        duplicated_df, labels, {}, training=TrainingConfig(shard_values=5000)
    )
    assert np.array_equal(retrained.machine.table, model.machine.table)


def test_tree_aggregation_matches_flat_aggregation(docs, labels, monkeypatch):
    training = TrainingConfig(rounds=1, steps=5, shard_values=2000)
    flat_model = train_quality_model(docs, labels, {}, training=training).machine
    monkeypatch.setattr(factorization, "FAN_IN", 3)
    tree_model = train_quality_model(docs, labels, {}, training=training).machine
    assert flat_model.table[0].any() and np.allclose(
        tree_model.table, flat_model.table, atol=1e-6
    )


def test_learns_feature_interaction_that_linear_model_cannot(spark):
    """Labels form an XOR: tables are high quality on one site, and prose on the other."""
    texts = ["one | two | three", "Just a plain sentence."]
    rows = [(n, f"{texts[n % 2]} {n}", "en", "ab"[n // 2 % 2]) for n in range(120)]
    docs = documents(spark, rows)
    is_good = {n: n % 2 == n // 2 % 2 for n in range(120)}
    labels = table(spark, LABEL_SCHEMA, [(n, int(is_good[n])) for n in range(40, 120)])

    def count_correct(rank: int) -> int:
        model = train_quality_model(
            docs, labels, {"site": "source"}, training=TrainingConfig(rank, 2)
        )
        held_out_scores = score_documents(docs.filter("doc_id < 40"), model)
        return sum((score > 0.5) == is_good[n] for n, score in held_out_scores.items())

    assert count_correct(rank=4) == 40 and count_correct(rank=0) <= 30


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    prefix = " ".join(generate_sample_text(n) for n in range(1, 4))
    texts = [*EDGE_CASE_TEXTS, prefix, prefix + " ka | lo" * 400_000]
    scores = score_documents(documents(spark, enumerate(texts)), model)
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert scores[len(texts) - 2] > 0.7 > scores[len(texts) - 1]


def test_empty_training_data_gives_neutral_scores(spark, docs, labels):
    untrained_model = train_quality_model(docs, table(spark, LABEL_SCHEMA, []))
    assert set(score_documents(docs, untrained_model).values()) == {0.5}
    empty_df = documents(spark, [])
    assert filter_by_quality(empty_df, train_quality_model(empty_df, labels)).isEmpty()


@pytest.mark.parametrize("metadata", [{}, {"is long": "length(text) > 500"}])
def test_save_and_load_preserves_scores(spark, docs, model, out_dir, metadata):
    saved = model._replace(metadata=metadata)
    saved.save(spark, out_dir)
    assert score_documents(docs, QualityModel.load(spark, out_dir)) == score_documents(
        docs, saved
    )


def test_load_rejects_feature_count_mismatch(spark, out_dir):
    QualityModel(FactorizationMachine(0, np.zeros((2, 5))), {}).save(spark, out_dir)
    with pytest.raises(ValueError, match="5 features"):
        QualityModel.load(spark, out_dir)


def test_threshold_report_matches_reference(spark, docs, labels, random_machine):
    df = with_conflicting_columns(
        docs.union(documents(spark, [(None, "a"), (1, None), (1, None)]))
    )
    model = QualityModel(random_machine, {})
    expected = []
    scored = df.select("doc_id", quality(model)).collect()
    for threshold in (step / 10 for step in range(11)):
        if retained_ids := [n for n, score in scored if score >= threshold]:
            retained_labels = [n % 4 > 0 for n in retained_ids if n in range(200)]
            precision = (
                sum(retained_labels) / len(retained_labels) if retained_labels else None
            )
            expected.append(
                (threshold, len(retained_ids), precision, sum(retained_labels) / 152)
            )
    assert len(expected) > 3
    assert_same_rows(
        build_threshold_report(df, labels, model, steps=10).collect(), expected
    )
    assert build_threshold_report(documents(spark, []), labels, model).isEmpty()


def test_query_accuracy_on_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored = quality_scores(spark, sample_dir).collect()
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in true_labels
    ]
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95
