"""Feature hashing for words and bigrams, with precomputed hashes for the most frequent ones.

A feature's bucket is the CRC-32 of its UTF-8 bytes modulo the number of buckets. The head
vocabulary caches the CRC state of each frequent word and the bucket of each frequent bigram. Tail
features are hashed directly, with a bigram resuming from its first word's CRC state. The contents
of the head therefore affect only performance, never the resulting bucket.
"""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, make_valid_utf8

from shelfline.llm.batches import SLICE_BYTES, iter_text_slices
from shelfline.llm.byte_words import (
    ALPHANUMERIC_BYTE_TABLE,
    split_words,
    iter_text_chunks,
)
from shelfline.llm.checksums import append_byte, crc32, extend_crc32

# Together with the entry limit, this bounds the size of the head vocabulary.
_MAX_HEAD_WORD_LENGTH = 32

# A feature with this corpus frequency also reaches it in some slice, which emits it as a candidate.
_MIN_CANDIDATE_FREQUENCY = 1 / 50_000


class HashedFeatures(NamedTuple):
    """The ``text`` index and ``bucket`` of each word and bigram, and ``words`` counts per text."""

    text: np.ndarray
    bucket: np.ndarray
    words: np.ndarray


class HeadVocabulary(NamedTuple):
    """Cached hashes. A bigram's id is ``first * len(words) + second``, by index into ``words``."""

    buckets: int
    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, features: Sequence[bytes], num_buckets: int) -> "HeadVocabulary":
        """Build from distinct words and space-joined bigrams, also adding each bigram's words."""
        ngrams = [feature.split(b" ") for feature in features]
        words = sorted({word for ngram in ngrams for word in ngram})
        word_ids = {word: index for index, word in enumerate(words)}
        bigrams = [ngram for ngram in ngrams if len(ngram) == 2]
        bigram_ids = pa.array(
            [word_ids[a] * len(words) + word_ids[b] for a, b in bigrams], pa.int64()
        )
        bigram_array = pa.array(map(b" ".join, bigrams), pa.large_binary())
        word_array = pa.array(words, pa.large_binary())
        return cls(
            num_buckets,
            word_array,
            crc32(word_array),
            bigram_ids,
            crc32(bigram_array) % num_buckets,
        )

    def spelled(self) -> pa.Array:
        """Return the words and space-joined bigrams from which :meth:`of` can rebuild this head."""
        words = self.words.cast(pa.binary())
        word_indices = np.divmod(np.asarray(self.pairs), max(len(words), 1))
        bigrams = pc.binary_join_element_wise(*map(words.take, word_indices), b" ")
        return pa.concat_arrays([words, bigrams])

    def features(self, texts: pa.Array) -> HashedFeatures:
        """Hash every word and bigram in the non-null texts, including repeats."""
        words = split_words(texts, ALPHANUMERIC_BYTE_TABLE)
        head_indices = _lookup_indices(words.vocabulary, self.words)
        in_head = head_indices >= 0
        states = np.empty(len(head_indices), np.uint32)
        states[in_head] = self.states[head_indices[in_head]]
        states[~in_head] = crc32(words.vocabulary.filter(~in_head))

        bigram_text, first, second = words.neighbours()
        bigram_ids = head_indices[first] * len(self.words) + head_indices[second]
        bigram_indices = _lookup_indices(
            pa.array(bigram_ids, mask=~(in_head[first] & in_head[second])), self.pairs
        )
        in_tail = bigram_indices < 0
        prefix_states = append_byte(states, ord(" "))[first[in_tail]]
        bigram_buckets = np.empty(len(bigram_indices), np.uint32)
        bigram_buckets[~in_tail] = self.pair_buckets[bigram_indices[~in_tail]]
        bigram_buckets[in_tail] = (
            extend_crc32(prefix_states, words.vocabulary, second[in_tail])
            % self.buckets
        )

        word_buckets = (states % self.buckets)[words.entry]
        word_counts = np.bincount(words.text, minlength=len(texts))
        return HashedFeatures(
            np.r_[words.text, bigram_text],
            np.r_[word_buckets, bigram_buckets],
            word_counts,
        )

    def feature_runs(
        self, texts: pa.Array, chunk_bytes: int = SLICE_BYTES
    ) -> Iterator[HashedFeatures]:
        """Yield a slice's :meth:`features` in batches, with memory bounded for any text length.

        A single text is processed in chunks. A bigram that spans a chunk boundary is yielded as
        its own batch.
        """
        if len(texts) != 1:
            yield self.features(texts)
            return
        zero, prefix_state = np.zeros(1, np.int64), None
        for chunk in iter_text_chunks(texts, ALPHANUMERIC_BYTE_TABLE, chunk_bytes):
            yield self.features(pa.array([chunk]))
            if normalized := chunk.translate(ALPHANUMERIC_BYTE_TABLE).strip(b"\0"):
                if prefix_state is not None:
                    bucket = (
                        zlib.crc32(normalized.partition(b"\0")[0], prefix_state)
                        % self.buckets
                    )
                    yield HashedFeatures(zero, np.array([bucket], np.uint32), zero)
                prefix_state = zlib.crc32(normalized.rpartition(b"\0")[2] + b" ")


def fit_head_vocabulary(
    docs: DataFrame, num_buckets: int, size: int = 20_000
) -> HeadVocabulary:
    """Build a head vocabulary from up to ``size`` of the most frequent features in ``text``.

    Only features that are frequent within a slice are shuffled, which excludes the long tail.
    """

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                chunks = (
                    pa.array([chunk])
                    for chunk in iter_text_chunks(texts, ALPHANUMERIC_BYTE_TABLE)
                )
                yield from map(
                    _count_frequent_features, chunks if len(texts) == 1 else [texts]
                )

    texts = docs.select(make_valid_utf8("text").alias("text"))
    candidates = texts.mapInArrow(count_candidates, "feature binary, uses long")
    totals = candidates.groupBy("feature").agg(F.sum("uses").alias("uses"))
    top_features = totals.orderBy(desc("uses"), "feature").limit(size)
    return HeadVocabulary.of(top_features.toArrow()["feature"].to_pylist(), num_buckets)


def _count_frequent_features(texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts, ALPHANUMERIC_BYTE_TABLE)
    vocabulary = words.vocabulary.cast(pa.binary())
    min_count = 1 + len(words.entry) * _MIN_CANDIDATE_FREQUENCY
    word_counts = np.bincount(words.entry, minlength=len(vocabulary))
    is_frequent = (word_counts >= min_count) & (
        np.asarray(pc.binary_length(vocabulary)) <= _MAX_HEAD_WORD_LENGTH
    )

    _, first, second = words.neighbours()
    bigram_ids = (first * len(vocabulary) + second)[
        is_frequent[first] & is_frequent[second]
    ]
    bigram_ids, bigram_counts = np.unique(bigram_ids, return_counts=True)
    word_indices = np.divmod(
        bigram_ids[bigram_counts >= min_count], max(len(vocabulary), 1)
    )
    bigrams = pc.binary_join_element_wise(*map(vocabulary.take, word_indices), b" ")
    features = pa.concat_arrays([vocabulary.filter(is_frequent), bigrams])
    counts = np.r_[word_counts[is_frequent], bigram_counts[bigram_counts >= min_count]]
    return pa.record_batch([features, counts], ["feature", "uses"])


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
