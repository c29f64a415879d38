"""Language identification with span-level labels for mixed-language text.

A word's script narrows its candidates to the languages written in that script. The candidates are
scored on the word's character n-grams, and Viterbi decoding with a language-switch penalty merges
words into spans.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    get,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from shelfline.llm.batches import map_texts, sizes_to_offsets, iter_text_slices
from shelfline.llm.columns import long_array
from shelfline.llm.viterbi import viterbi_decode
from shelfline.llm.words import NUM_SCRIPT_CODES, Alphabet, Words, unicode_alphabet

UNDETERMINED = "und"

# Bounds on the n-gram hash buckets per language. The count is a power of two; each takes 4 bytes.
_LEAST_BUCKETS, _MOST_BUCKETS = 1 << 8, 1 << 18

_MAX_NGRAM_SIZE = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A language is considered to use a script if at least this fraction of its words are in it.
_MIN_SCRIPT_FRACTION = 0.05

# Cap, in nats, on one word's penalty against a candidate, so a proper noun cannot start a new span.
_WORD_EVIDENCE = 5.0

# Budget for how much a task scores at once, in text bytes times number of languages.
_SLICE_CELLS = 12 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


class LanguageModel(NamedTuple):
    """N-gram log likelihoods and a script mask for each language, most frequent language first."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray


def train_language_model(
    docs: DataFrame, sample_per_language: int = 10_000, model_bytes: int = 64 << 20
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    Languages with more than ``sample_per_language`` rows are downsampled to about that many by a
    hash of ``doc_id`` and text. Tasks count n-grams, and only the aggregated counts are collected.

    The model is shipped to every task, so all languages share the ``model_bytes`` budget. The
    default allows one megabyte each for 64 languages, or less each for up to 65,536.
    """
    labelled = docs.filter("lang IS NOT NULL")
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(language_counts.take(model_bytes // 4 // _LEAST_BUCKETS + 1))
    if (bucket_budget := model_bytes // 4 // max(len(doc_counts), 1)) < _LEAST_BUCKETS:
        raise ValueError(
            f"model_bytes is too low for {len(doc_counts)} or more languages"
        )
    num_buckets = min(1 << bucket_budget.bit_length() - 1, _MOST_BUCKETS)

    language_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    doc_count = get(long_array(doc_counts.values()), language_index.cast("int"))
    sample_key = pmod(xxhash64("doc_id", "text"), doc_count)
    sample = labelled.filter(sample_key < sample_per_language).select(
        language_index.alias("language"), make_valid_utf8("text").alias("text")
    )
    alphabet = unicode_alphabet()
    partial_counts = sample.mapInArrow(
        lambda batches: _count_features(batches, alphabet, num_buckets),
        "language long, feature long, n double",
    )
    aggregated = partial_counts.groupBy("language", "feature").sum("n").toArrow()
    language_ids, feature_ids, totals = map(np.asarray, aggregated.columns)
    counts = np.zeros((len(doc_counts), num_buckets + NUM_SCRIPT_CODES), np.float32)
    counts[language_ids, feature_ids] = totals

    has_features = counts.any(axis=1)
    ngram_counts, script_counts = np.hsplit(counts[has_features], [num_buckets])
    script_mask = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    languages = [name for name, has_words in zip(doc_counts, has_features) if has_words]
    return LanguageModel(languages, _log_likelihoods(ngram_counts), script_mask)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` based only on the full ``text``, with no shuffle.

    Each span runs from its first word to its last, as zero-based, end-exclusive code point offsets.
    The prediction is the language with the most letters, with ties going to the one more frequent
    in training. The score is its fraction of the letters times the model's confidence in them.

    The result is ``und`` with score 0 and no spans if the text is null, empty or has no letters, or
    if the model is empty. Words in a script that no language uses join the surrounding span and
    lower the score; a text with only such words gets the most frequent language and score 0.
    """
    alphabet = unicode_alphabet()

    def predict_batch(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            alphabet.split(texts), len(texts), model, switch_penalty
        )

    if model.languages:
        prediction = map_texts(
            "text",
            predict_batch,
            _PREDICTION_SCHEMA,
            _SLICE_CELLS // max(len(model.languages), 4),
        )
    else:
        prediction = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    fields = {name: col("lang_pred")[name] for name in ("lang_pred", "score", "spans")}
    return docs.withColumn("lang_pred", prediction).withColumns(fields)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows reaching ``min_score`` in one of ``languages`` (default: any)."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    is_allowed = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select("row.*")


def _hash_ngrams(words: Words, num_buckets: int) -> np.ndarray:
    """Hash the n-gram of each size at each position of ``words.spelling``, never across words."""
    num_positions = len(words.spelling) - 1
    remaining = np.repeat(words.spaces[1:], np.diff(words.spaces)) - np.arange(
        num_positions
    )
    code_points = np.pad(words.spelling, (0, _MAX_NGRAM_SIZE))
    ngrams = np.empty((_MAX_NGRAM_SIZE, num_positions), np.intp)
    hashes = np.zeros(num_positions, np.uint64)
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (
            hashes + code_points[offset : offset + num_positions]
        ) * _HASH_MULTIPLIER
        ngrams[offset] = np.where(
            remaining >= offset, hashes >> (65 - num_buckets.bit_length()), num_buckets
        )
    return ngrams


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-language counts of n-grams and, indexed after them, words by script."""
    counts = defaultdict(lambda: np.zeros(num_buckets + NUM_SCRIPT_CODES))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = alphabet.split(texts)
                word_counts = np.bincount(words.entry)
                position_weights = np.repeat(word_counts, np.diff(words.spaces))
                ngram_counts, script_counts = np.split(counts[language], [num_buckets])
                for ngrams in _hash_ngrams(words, num_buckets):
                    ngram_counts += np.bincount(
                        ngrams, position_weights, num_buckets + 1
                    )[:-1]
                script_counts += np.bincount(
                    words.entry_script, word_counts, NUM_SCRIPT_CODES
                )
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "language": np.full(len(feature_ids), language),
                "feature": feature_ids,
                "n": feature_counts[feature_ids],
            }
        )


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Return log likelihoods smoothed towards the all-language mean, so unseen n-grams are neutral."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (
        frequencies.sum(axis=0) / max(len(frequencies), 1) + 1 / counts.shape[1]
    )
    scores = np.log(frequencies + 0.05 * background) / _MAX_NGRAM_SIZE
    return np.pad(scores, ((0, 0), (0, 1)))


def _score_vocabulary(words: Words, model: LanguageModel) -> np.ndarray:
    """Score each distinct word per language: 0 for the best, minus infinity for non-candidates."""
    is_candidate = model.writes[:, words.entry_script]
    scores = np.zeros(is_candidate.shape, np.float32)
    ngrams = _hash_ngrams(words, model.gram_scores.shape[1] - 1)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        position_scores = model.gram_scores[language].take(ngrams).sum(axis=0)
        scores[language] = np.add.reduceat(position_scores, words.spaces[:-1])
    best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -_WORD_EVIDENCE), -np.inf
    )
    scores[:, ~is_candidate.any(axis=0)] = 0
    return scores


def _predict_languages(
    words: Words, num_texts: int, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    num_languages = len(model.languages)
    word_counts = np.bincount(words.text, minlength=num_texts)
    scores = _score_vocabulary(words, model).take(words.entry, axis=1)
    labels = viterbi_decode(scores, word_counts, switch_penalty)

    known_script_lengths = (
        words.length * model.writes.any(axis=0)[words.entry_script][words.entry]
    )
    letter_counts = np.bincount(
        words.text * num_languages + labels,
        known_script_lengths,
        num_texts * num_languages,
    )
    letter_counts = letter_counts.reshape(num_texts, num_languages)
    top_language = letter_counts.argmax(axis=1)
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        np.bincount(words.text, words.length, num_texts), 1
    )

    in_top_language = labels == top_language[words.text]
    logits = np.array(
        [
            np.bincount(words.text, np.where(in_top_language, row, 0), num_texts)
            for row in scores
        ]
    )
    odds = np.exp(logits - logits.max(axis=0))
    confidence = odds[top_language, np.arange(num_texts)] / odds.sum(axis=0)

    language_names = pa.array([*model.languages, UNDETERMINED])
    predicted = language_names.take(
        np.where(word_counts > 0, top_language, num_languages)
    )
    columns = [
        predicted,
        letter_fraction * confidence,
        _build_spans(words, labels, num_texts, language_names),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _build_spans(
    words: Words, labels: np.ndarray, num_texts: int, language_names: pa.Array
) -> pa.Array:
    span_keys = words.text * len(language_names) + labels
    first = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last = np.flatnonzero(np.diff(span_keys, append=-1))
    columns = [
        words.start[first],
        (words.start + words.length)[last],
        language_names.take(labels[first]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    offsets = sizes_to_offsets(np.bincount(words.text[first], minlength=num_texts))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
