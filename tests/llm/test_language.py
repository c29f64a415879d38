import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from shelfline.llm.queries import document_languages
from shelfline.llm.viterbi import viterbi_decode
from shelfline.llm.words import unicode_alphabet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import read_rows, values

SYLLABLES = {"ka": "ka ti mo ru sen", "lo": "lø ph yl ew ång", "ru": "да ни ко ст ва"}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return generate_text(random.Random(seed), SYLLABLES[language], num_words)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["ka"] * 30 + ["lo"] * 20 + ["ru"] * 10
    rows = [
        (n, generate_language_text(language, 40, n + 1), language)
        for n, language in enumerate(languages)
    ]
    invalid_rows = [
        (100, None, "zz"),
        (101, "123", "zz"),
        (102, "no label", None),
        (None, "ka", "ka"),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + invalid_rows))
    )


def predict_languages(spark, model, texts):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    return predictions.orderBy("doc_id").select("lang_pred", "score", "spans").collect()


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 7, 5)
    penalty = float(rng.integers(0, 4))
    scores = rng.integers(-4, 1, (3, lengths.sum())).astype(np.float32)
    scores[1, rng.random(lengths.sum()) < 0.2] = -np.inf
    labels = viterbi_decode(scores, lengths, penalty)

    def path_score(path, indices):
        switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(scores[label, index] for label, index in zip(path, indices))
            - penalty * switches
        )

    for indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)):
        paths = itertools.product(range(3), repeat=len(indices))
        assert path_score(labels[indices], indices) == max(
            path_score(path, indices) for path in paths
        )


@given(st.lists(st.text("aZéß́ДяΩ漢か1 .\n😀"), min_size=1))
@settings(deadline=None)
def test_tokenizes_words_as_single_script_letter_runs(texts):
    scripts = (r"\p{Latin}", r"\p{Cyrillic}", r"\p{Greek}", r"[\p{Han}\p{Hiragana}]")
    word_pattern = "|".join(rf"(?:{script}\p{{M}}*)+" for script in scripts)
    expected = [
        (text_index, match.start(), len(match[0]), match[0].lower())
        for text_index, text in enumerate(texts)
        for match in regex.finditer(word_pattern, text)
    ]
    words = unicode_alphabet().split(pa.array(texts))
    tokens = words.vocabulary().take(words.entry).to_pylist()
    assert list(zip(words.text, words.start, words.length, tokens)) == expected


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_language_text("ka", 30),
        generate_language_text("lo", 90),
        generate_language_text("ru", 1),
        generate_language_text("ka", 20),
    ]
    text = "« " + " — ".join(parts) + " »"
    [prediction] = predict_languages(spark, model, [text])
    assert [text[span.start : span.end] for span in prediction.spans] == parts
    assert [span.lang for span in prediction.spans] == ["ka", "lo", "ru", "ka"]
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert (prediction.lang_pred, prediction.score) == (
        "lo",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_loanword_does_not_start_new_span(spark, model):
    [prediction] = predict_languages(
        spark,
        model,
        [
            f"{generate_language_text('ka', 10)} løphång {generate_language_text('ka', 10)}".upper()
        ],
    )
    assert [span.lang for span in prediction.spans] == ["ka"]


def test_long_text_is_not_truncated(spark, model):
    [prediction] = predict_languages(
        spark,
        model,
        [
            generate_language_text("ka", 100_000)
            + " "
            + generate_language_text("lo", 150_000)
        ],
    )
    assert (prediction.lang_pred, len(prediction.spans)) == ("lo", 2)


def test_handles_edge_case_texts(spark, model):
    assert model.languages == ["ka", "lo", "ru"]
    *edge_cases, unknown_script = predict_languages(
        spark, model, [*EDGE_CASE_TEXTS, "漢字 ελληνικά"]
    )
    for text, prediction in zip(EDGE_CASE_TEXTS, edge_cases):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang_pred in ("ka", "lo") and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, [])
    assert (unknown_script.lang_pred, unknown_script.score) == ("ka", 0)


def test_filter_returns_matching_rows_unchanged(spark, model):
    rows = [(1, generate_language_text("ka", 9))] * 2 + [
        (None, generate_language_text("lo", 9)),
        (3, None),
        (4, "ελληνικά"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "score") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert values(filter_by_language(docs, model, languages=["lo"]), "doc_id") == [None]


def reference_language(model, text: str) -> str:
    """Score word n-grams, brute-force the best labelling, and return the language with the most letters."""
    words, scores = text.split(), []
    for word in words:
        total = np.zeros(len(model.languages))
        for start, size in itertools.product(range(len(word) + 1), range(1, 6)):
            if len(ngram := f" {word} "[start : start + size]) == size:
                ngram_hash = 0
                for char in ngram:
                    ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
                total += model.gram_scores[:, ngram_hash >> 46]
        script_mask = np.array(
            [(name == "ru") == (word >= "а") for name in model.languages]
        )
        scores.append(
            np.where(
                script_mask, np.maximum(total - total[script_mask].max(), -5), -np.inf
            )
        )

    def path_score(path: tuple) -> float:
        switches = sum(a != b for a, b in itertools.pairwise(path))
        return sum(score[label] for score, label in zip(scores, path)) - 12 * switches

    best_path = max(
        itertools.product(range(len(model.languages)), repeat=len(words)),
        key=path_score,
    )
    return model.languages[
        np.bincount(best_path, [len(word) for word in words]).argmax()
    ]


def test_predictions_match_reference_and_break_ties_by_language_frequency(spark, model):
    rng = random.Random(5)
    pairs = (rng.sample(list(SYLLABLES), 2) for _ in range(30))
    texts = [
        f"{generate_language_text(a, 3, n)} {generate_language_text(b, n % 5, n)}".lower()
        for n, (a, b) in enumerate(pairs)
    ]
    texts += ["kati дани", "дани kati"]
    predictions = identify_languages(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    predicted_langs = [row.lang_pred for row in predictions.collect()]
    assert predicted_langs == [reference_language(model, text) for text in texts]
    assert predicted_langs[-2:] == [min("ka", "ru", key=model.languages.index)] * 2


def test_model_respects_size_limit_with_hundreds_of_languages(spark):
    names = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)][
        :300
    ]
    docs = documents(
        spark, [(n, f"{name}{name} " * 5, name) for n, name in enumerate(names)]
    )
    model = train_language_model(docs, model_bytes=8 << 20)
    assert len(model.languages) == 300 and model.gram_scores.nbytes <= 8 << 20
    assert identify_languages(docs, model).filter("lang_pred = lang").count() == 300


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    empty_model = train_language_model(empty_df)
    assert tuple(predict_languages(spark, empty_model, ["kati"])[0]) == ("und", 0, [])
    assert filter_by_language(documents(spark, [(1, "kati")]), empty_model).count() == 0


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
