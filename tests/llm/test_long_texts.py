"""Test that chunked text processing matches whole-text results while using far less memory."""

import re
import tracemalloc
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.byte_words import (
    LETTER_BYTE_TABLE,
    ALPHANUMERIC_BYTE_TABLE,
    count_words,
    split_words,
    iter_text_chunks,
)
from shelfline.llm.divergence import audit_sources
from shelfline.llm.head_vocabulary import HeadVocabulary
from shelfline.llm.text_shape import STATISTICS, compute_shape_statistics
from tests.expected import assert_same_rows
from tests.llm.corpus import documents
from tests.llm.test_divergence import reference_audit
from tests.llm.test_resampling import reference_buckets

TEXT = st.text("abAB1 _]^\\é😀\0\n", max_size=60)
PIECE_BYTES = st.integers(1, 9)
HEAD_VOCABULARY = HeadVocabulary.of([b"a", b"b", b"a b", b"ab"], 10_000)


def alone(text: str) -> pa.Array:
    """Return the text as a one-element slice of an Arrow batch, as Spark tasks receive it."""
    return pa.array(["before", text, "after"])[1:2]


def measure_peak_bytes(func: Callable) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@settings(deadline=None)
@given(TEXT, PIECE_BYTES)
def test_chunking_preserves_bytes_and_word_boundaries(text, chunk_bytes):
    assert (
        b"".join(iter_text_chunks(alone(text), LETTER_BYTE_TABLE, chunk_bytes))
        == text.encode()
    )
    words, counts = count_words(alone(text), LETTER_BYTE_TABLE, chunk_bytes)
    expected = Counter(re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()))
    assert sorted(zip(words.to_pylist(), counts)) == sorted(expected.items())


@settings(deadline=None)
@given(TEXT, PIECE_BYTES)
def test_bigrams_span_chunk_boundaries_and_chunks_without_words(text, chunk_bytes):
    runs = list(HEAD_VOCABULARY.feature_runs(alone(text), chunk_bytes))
    expected = reference_buckets(text)
    assert sorted(bucket for run in runs for bucket in run.bucket) == sorted(expected)
    assert sum(run.words for run in runs).tolist() == [(len(expected) + 1) // 2]


@settings(deadline=None)
@given(st.lists(TEXT, min_size=1))
def test_word_statistics_match_reference(texts):
    batch = pa.array(texts)
    for text, row in zip(
        texts,
        compute_shape_statistics(batch, split_words(batch, ALPHANUMERIC_BYTE_TABLE)),
    ):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        bigrams, num_words = list(zip(words, words[1:])), max(len(words), 1)
        expected = {
            "digits": text.count("1") / max(len(text.encode()), 1),
            "word_length": min(sum(map(len, words)) / num_words / 16, 1),
            "short_words": sum(len(word) <= 3 for word in words) / num_words,
            "repeated_words": (len(words) - len(set(words))) / num_words,
            "repeated_pairs": (len(bigrams) - len(set(bigrams))) / num_words,
            "stutters": sum(first == second for first, second in bigrams) / num_words,
        }
        assert {
            name: row[STATISTICS.index(name)] for name in expected
        } == pytest.approx(expected)


def test_chunking_keeps_peak_memory_below_text_size():
    texts = alone("ka lo mi " * 1_000_000)
    chunk_bytes = 1 << 16

    def count_features() -> None:
        assert (
            sum(
                len(run.bucket)
                for run in HEAD_VOCABULARY.feature_runs(texts, chunk_bytes)
            )
            == 5_999_999
        )

    assert measure_peak_bytes(count_features) < texts.nbytes
    assert (
        measure_peak_bytes(lambda: count_words(texts, LETTER_BYTE_TABLE, chunk_bytes))
        < texts.nbytes
    )


def test_audit_counts_multi_chunk_text_as_one_document(spark):
    rows = [
        (1, "only shared " * 600_000, "en", "long"),
        (2, "1 " * 1_500_000, "en", "digits"),
    ]
    rows += [(3, "shared other", "en", "a"), (4, "other other", "en", "b")]
    audit = audit_sources(documents(spark, rows), min_documents=2)
    assert_same_rows(audit.collect(), reference_audit(rows, 2, 50))
