"""Toxicity tests on synthetic texts: invented words, with mild insults inserted where needed."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.llm import toxicity_features as features
from shelfline.llm.label_model import UNKNOWN, fit_label_model
from shelfline.llm.queries import toxicity_scores
from shelfline.llm.terms import extract_terms, count_terms
from shelfline.llm.toxicity import drop_toxic, toxicity, train_toxicity_model
from shelfline.llm.voters import DEFAULT_VOTERS, compute_vote_masks
from shelfline.llm.words import unicode_alphabet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows, values

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text_with(seed: int, extra_terms: list[str], words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = generate_text(rng, "ka ti mo ru sen ba lu", words).split() + extra_terms
    return " ".join(rng.sample(tokens, len(tokens)))


def score_texts(spark, model, texts) -> list[float]:
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [row[0] for row in docs.select(toxicity("text", model)).collect()]


@pytest.fixture(scope="module")
def unlabelled_model(spark):
    """Train without labels. Every tenth text has known insults plus a word no voter matches."""
    rng = random.Random(0)
    known_insults = ["idiot", "morons", "worthless", "pathetic", "scum", "trash"]
    extra_terms = (
        [*rng.sample(known_insults, 3), "zorblax"] * (n % 10 == 0) for n in range(600)
    )
    rows = [(n, generate_text_with(n, terms)) for n, terms in enumerate(extra_terms)]
    rows += [
        *rows[:3],
        *((None, text) for text in EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 1000),
    ]
    return train_toxicity_model(with_conflicting_columns(documents(spark, rows)))


def test_label_model_recovers_voter_accuracies_and_correlation():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    firing_rates = np.array([[0.02, 0.05, 0.1, 0.01, 0.15], [0.8, 0.6, 0.7, 0.5, 0.3]])
    fired = rng.random((len(true_labels), 5)) < firing_rates[true_labels.astype(int)]
    correlated_votes = [
        fired[:, 4] ^ (rng.random(len(true_labels)) < 0.01) for _ in range(2)
    ]
    masks = np.column_stack([fired, *correlated_votes]) @ (1 << np.arange(7))
    votes, counts = np.unique(masks, return_counts=True)
    model = fit_label_model(
        votes, np.full(len(votes), UNKNOWN), counts, [2.0] * 4 + [0.5] * 3
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4]
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert np.allclose(model.firing[:, 0, :5], firing_rates, atol=0.02)
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1110000, 0b0000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_voters_fire_on_matching_texts():
    cases = {
        "What an IDIOT.": ["insults"],
        "You're such a joke, shut up": ["mockery", "dismissal"],
        "THIS WAY OUT NOW !!!": ["shouting", "exclaiming"],
        "Thanks for the trashcan": ["courtesy"],
        "Quel crétin": ["french"],
        "": [],
    }
    texts = pa.array(list(cases))
    vote_masks = compute_vote_masks(
        texts, unicode_alphabet().split(texts), DEFAULT_VOTERS
    )
    for expected_names, mask in zip(cases.values(), vote_masks):
        assert [
            voter.name for bit, voter in enumerate(DEFAULT_VOTERS) if mask >> bit & 1
        ] == expected_names


def test_terms_include_words_and_prefix_stems():
    texts = ["Überall über, über!", "", "a überallhin"]
    words = unicode_alphabet().split(pa.array(texts))
    terms = extract_terms(words)
    expected = Counter(
        (text_index, term)
        for text_index, text in enumerate(texts)
        for word in text.lower().replace(",", "").replace("!", "").split()
        for term in [word, *(word[:n] + "*" for n in range(4, min(len(word), 7) + 1))]
    )
    counts = zip(*count_terms(words, terms))
    assert {
        (text_index, terms[term_id].as_py()): count
        for text_index, term_id, count in counts
    } == expected


def test_classifier_generalises_beyond_voters_without_labels(spark, unlabelled_model):
    texts = [
        generate_text_with(1, terms)
        for terms in ([], ["Idiot", "scum"], ["zorblax"] * 3)
    ]
    clean_score, known_insult_score, new_insult_score = score_texts(
        spark, unlabelled_model, texts
    )
    assert clean_score < 0.1 and min(known_insult_score, new_insult_score) > 0.5
    assert unlabelled_model.precisions["insults"] > 0.9


def reference_score(model, text: str) -> float:
    words = re.findall("[a-z]+", text.lower())
    weights = model.classifier.table[0]

    def find_positions(terms) -> list[int]:
        pattern = "|".join(term.replace("*", ".*") for term in terms)
        return [
            position
            for position, word in enumerate(words)
            if re.fullmatch(pattern, word)
        ]

    hashes = [zlib.crc32(word.encode()) for word in words]
    bigram_hashes = [
        a * features.PAIR_MULTIPLIER + b for a, b in zip(hashes, hashes[1:])
    ]
    bucket_counts = Counter(
        value % features.WORD_BUCKETS for value in hashes + bigram_hashes
    )
    scale = features.WORD_FEATURE_SCALE / (
        sum(map(np.log1p, bucket_counts.values())) or 1
    )
    feature_values = {
        bucket: scale * np.log1p(count) for bucket, count in bucket_counts.items()
    }
    for column, voter in enumerate(model.voters, features.FIRST_VOTE):
        is_pattern = hasattr(voter, "regex")
        fired = (
            re.search(voter.regex, text)
            if is_pattern
            else find_positions(voter.terms.split())
        )
        feature_values[column] = bool(fired)
    hits = find_positions(model.lexicon)
    max_window_hits = max(
        (sum(a <= b < a + features.PASSAGE_WORDS for b in hits) for a in hits),
        default=0,
    )
    density = 100 * len(hits) / max(len(words), 1)
    for column, metric in (
        (features.DENSITY, density),
        (features.WORST_PASSAGE, max_window_hits),
    ):
        feature_values[column] = features.LEXICON_FEATURE_SCALE * np.log1p(metric)
    log_odds = model.classifier.bias + sum(
        weights[n] * value for n, value in feature_values.items()
    )
    return 1 / (1 + np.exp(-log_odds))


def test_scores_match_reference(spark, unlabelled_model):
    extra_terms = ([], ["Idiot"], ["zorblax", "thanks"], ["shut up!!!", "scum"] * 2)
    texts = [
        "",
        *(
            generate_text_with(n, terms, words=n * 300 + 5)
            for n, terms in enumerate(extra_terms)
        ),
    ]
    expected = [reference_score(unlabelled_model, text) for text in texts]
    assert score_texts(spark, unlabelled_model, texts) == pytest.approx(
        expected, rel=1e-4
    )


def test_pattern_flags_text_only_with_support_in_training_corpus(
    spark, unlabelled_model
):
    threat = "I will hurt you"
    empty_score, unseen_threat_score = score_texts(
        spark, unlabelled_model, ["", threat]
    )
    assert 10 * empty_score < unseen_threat_score < 0.5
    assert np.isnan(unlabelled_model.precisions["german"])
    assert "abschaum" not in unlabelled_model.lexicon

    rng = random.Random(1)
    toxic_terms = [threat, "idiot", "scum", "worthless"]
    extra_terms = (
        [t for t in toxic_terms if n % 8 == 0 and rng.random() < 0.6]
        for n in range(800)
    )
    rows = [(n, generate_text_with(n, terms)) for n, terms in enumerate(extra_terms)]
    model = train_toxicity_model(documents(spark, rows))
    assert (
        min(
            score_texts(
                spark, model, [threat, generate_text_with(1, ["gonna beat you"])]
            )
        )
        > 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark, unlabelled_model):
    clean_text = generate_text_with(2, [], words=200_000)
    clean_score, toxic_score = score_texts(
        spark,
        unlabelled_model,
        [clean_text, clean_text + " worthless zorblax idiot" * 20],
    )
    assert clean_score < 0.5 < toxic_score


def test_learns_slang_from_labels_without_overfitting_to_near_duplicates(spark):
    slang = ["grumpfa", "grumpfel", "grumpfix", "grumpfor"]
    rows = [
        (n, generate_text_with(n, slang[n % 3 :][:2] * (n % 8 == 0)))
        for n in range(400)
    ]
    duplicated_text = generate_text_with(999, ["rarity", *slang], words=300)
    rows += [(n * 8, f"{duplicated_text} {n}") for n in range(50, 250)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows] + [
        (1, None),
        (None, 1),
        (-1, 1),
        (8, 0),
    ]
    model = train_toxicity_model(
        documents(spark, rows), table(spark, LABEL_SCHEMA, labels)
    )
    texts = [
        generate_text_with(5, ["grumpfung", "Grumpfs"]),
        generate_text_with(5, ["rarity"] * 2),
    ]
    slang_variant_score, benign_word_score = score_texts(spark, model, texts)
    assert benign_word_score < 0.5 < slang_variant_score


def test_scores_and_filters_edge_case_rows(spark, unlabelled_model):
    edge_case_scores = score_texts(spark, unlabelled_model, EDGE_CASE_TEXTS)
    assert len(set(edge_case_scores[:-2])) == 1 and all(
        0 < score < 0.1 for score in edge_case_scores
    )
    rows = (
        [(1, "kati")] * 2 + [(None, None)] + [(2, "worthless scum, pathetic idiot")] * 2
    )
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_toxic(docs, unlabelled_model)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        None,
        1,
        1,
    ]


def test_model_trained_on_empty_input_scores_below_threshold(spark):
    model = train_toxicity_model(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert 0 < score_texts(spark, model, ["kati"])[0] < 0.5


def test_held_out_accuracy_without_label_leakage(spark, sample_dirs, tmp_path):
    sample_dir = sample_dirs / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    corrupted_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*true_labels], "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored = toxicity_scores(spark, str(tmp_path)).collect()
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    assert {
        row.doc_id for row in scored if row.held_out
    } & true_labels.keys() == held_out_ids
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in held_out_ids
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )
