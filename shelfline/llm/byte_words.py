"""Vectorized word tokenization on ASCII delimiters, without decoding the UTF-8 bytes."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfline.llm.batches import SLICE_BYTES


class ByteWords(NamedTuple):
    """Words in input order, each with a text index (``text``) and ``vocabulary`` index (``entry``)."""

    text: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the first and second vocabulary indices of every bigram."""
        is_same_text = self.text[1:] == self.text[:-1]
        return (
            self.text[1:][is_same_text],
            self.entry[:-1][is_same_text],
            self.entry[1:][is_same_text],
        )


def build_byte_table(word_chars: str) -> bytes:
    """Build a translation table that maps word bytes to their normalized form and delimiters to 0.

    Words consist of the ASCII ``word_chars`` and all non-ASCII bytes. Only A to Z are lower-cased.
    """
    lowered = bytes(range(256)).lower()
    return bytes(b if b > 0x7F or chr(b) in word_chars else 0 for b in lowered)


LETTER_BYTE_TABLE = build_byte_table(string.ascii_lowercase)
ALPHANUMERIC_BYTE_TABLE = build_byte_table(string.ascii_lowercase + string.digits)


def split_words(texts: pa.Array, byte_table: bytes) -> ByteWords:
    """Tokenize non-null texts into maximal sequences of word bytes."""
    data, text_offsets = flatten_to_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
    is_word_byte = translated != 0
    follows_boundary = np.r_[True, ~is_word_byte]
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]

    word_bytes = translated[is_word_byte]
    word_offsets = np.r_[np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)]
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    words_per_text = np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    )
    text_indices = np.repeat(np.arange(len(texts)), words_per_text)
    return ByteWords(
        text_indices, words.indices.to_numpy().astype(np.int64), words.dictionary
    )


def iter_text_chunks(
    texts: pa.Array, byte_table: bytes, chunk_bytes: int = SLICE_BYTES
) -> Iterator[bytes]:
    """Yield chunks of a single non-null text, each ending at the first delimiter after ``chunk_bytes``.

    Words are never split, and an empty text yields one empty chunk. Tokenization uses many times
    the input size in memory, so chunking bounds memory usage regardless of text length.
    """
    data, _ = flatten_to_bytes(texts)
    delimiters = bytes(
        byte for byte, translated in enumerate(byte_table) if not translated
    )
    find_delimiter = re.compile(b"[%s]" % re.escape(delimiters)).search
    start = 0
    while match := find_delimiter(data.data, start + chunk_bytes):
        yield data[start : match.start()].tobytes()
        start = match.start()
    yield data[start:].tobytes()


def count_words(
    texts: pa.Array, byte_table: bytes, chunk_bytes: int = SLICE_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and counts of a single non-null text, using :func:`iter_text_chunks`."""
    chunk_counts = []
    for chunk in iter_text_chunks(texts, byte_table, chunk_bytes):
        _, word_ids, vocabulary = split_words(pa.array([chunk]), byte_table)
        chunk_counts.append(
            pa.table({"word": vocabulary, "uses": np.bincount(word_ids)})
        )
    by_word = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
    totals = by_word.aggregate([("uses", "sum")])
    return totals["word"].combine_chunks(), totals["uses_sum"].to_numpy()


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
