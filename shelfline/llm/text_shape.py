"""Language-independent text structure statistics for separating prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.byte_words import ByteWords, flatten_to_bytes

# Byte classes whose proportions are measured. Any other byte counts as a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".,;:",
    "outcries": b"!?",
}
_CLASS_BY_BYTE = {
    byte: class_id
    for class_id, members in enumerate(_BYTE_CLASSES.values())
    for byte in members
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, len(_BYTE_CLASSES)) for byte in range(256)
)

STATISTICS = (
    *(*_BYTE_CLASSES, "symbols", "size"),
    *(
        "word_length",
        "short_words",
        "repeated_words",
        "top_word",
        "repeated_pairs",
        "stutters",
    ),
    *("line_length", "repeated_lines", "finished_lines"),
)

_SHORT_WORD_BYTES = 3
_LINE_ENDINGS = list(b".?!\"'")


def compute_shape_statistics(texts: pa.Array, words: ByteWords) -> np.ndarray:
    """Return one row of ``STATISTICS`` in [0, 1] per non-null text; all zeros for an empty text."""
    statistics = [
        *_byte_statistics(texts),
        *_word_statistics(words, len(texts)),
        *_line_statistics(texts),
    ]
    return np.minimum(statistics, 1).T


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    # Use bytes.count to avoid the 64-bit index per byte that NumPy would need.
    class_ids = data.tobytes().translate(_BYTE_CLASS_TABLE)
    spans = list(pairwise(offsets.tolist()))
    class_counts = [
        [class_ids.count(class_id, *span) for span in spans]
        for class_id in range(len(_BYTE_CLASSES) + 1)
    ]
    counts = np.array(class_counts)
    sizes = np.diff(offsets)
    return [*counts / np.maximum(sizes, 1), np.log2(1 + sizes) / 20]


def _word_statistics(words: ByteWords, num_texts: int) -> list[np.ndarray]:
    words_per_text = np.maximum(np.bincount(words.text, minlength=num_texts), 1)
    vocab_size = max(len(words.vocabulary), 1)

    def mean_per_word(text_idx: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, weights, num_texts) / words_per_text

    keys = words.text * vocab_size + words.entry
    distinct_keys, counts = np.unique(keys, return_counts=True)
    text_idx, word_idx = np.divmod(distinct_keys, vocab_size)
    lengths = np.asarray(pc.binary_length(words.vocabulary))[word_idx]
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, counts - 1)
    adjacent_repeat_text_idx = words.text[1:][keys[1:] == keys[:-1]]
    keys = (keys[:-1] * vocab_size + words.entry[1:])[words.text[1:] == words.text[:-1]]
    bigram_keys, bigram_counts = np.unique(keys, return_counts=True)
    return [
        mean_per_word(text_idx, counts * lengths) / 16,
        mean_per_word(text_idx, counts * (lengths <= _SHORT_WORD_BYTES)),
        mean_per_word(text_idx, counts - 1),
        max_repeats / words_per_text,
        mean_per_word(bigram_keys // vocab_size**2, bigram_counts - 1),
        mean_per_word(adjacent_repeat_text_idx, np.ones(len(adjacent_repeat_text_idx))),
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute statistics over trimmed, non-blank lines. Duplicate lines are weighted by length."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(pc.list_flatten(line_lists))
    is_nonblank = np.asarray(pc.not_equal(lines, ""))
    text_idx = np.repeat(np.arange(len(texts)), pc.list_value_length(line_lists))[
        is_nonblank
    ]
    lines = lines.filter(is_nonblank)
    data, offsets = flatten_to_bytes(lines)

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts))

    line_keys = text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    counts = np.maximum(sum_per_text(None), 1)
    sizes = sum_per_text(np.diff(offsets))
    return [
        np.log2(1 + sizes / counts) / 16,
        sum_per_text(np.diff(offsets) * is_duplicate) / np.maximum(sizes, 1),
        sum_per_text(np.isin(data[offsets[1:] - 1], _LINE_ENDINGS)) / counts,
    ]
