"""Vectorized word tokenization for batches of texts. A word is a run of letters in one script."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfline.llm.batches import sizes_to_offsets

# The Unicode blocks of each script. Han and kana alternate within words, so they count as one.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x323AF),
    ],
    "Other": [],
}

# Scripts are numbered from 1 in the order above.
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES)
_MARK = 255
NUM_SCRIPT_CODES = len(SCRIPT_RANGES) + 1

# There are no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x33500


class Words(NamedTuple):
    """The words of a batch of texts, in order, and their vocabulary.

    For each word, ``text`` is the index of its text, ``start`` and ``length`` are its offset and
    length in code points, and ``entry`` is its vocabulary index. ``spelling`` holds the code points
    of the lower-cased entries with a space before and after each, at the positions in ``spaces``.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    entry: np.ndarray
    spelling: np.ndarray
    spaces: np.ndarray
    entry_script: np.ndarray

    def vocabulary(self) -> pa.Array:
        """Return the vocabulary entries as strings."""
        return pa.array(
            self.spelling.tobytes().decode("utf-32-le").split(), pa.string()
        )


class Alphabet(NamedTuple):
    """Lookup tables mapping each code point to its script and its lower-case form."""

    script: np.ndarray
    lower: np.ndarray

    def split(self, texts: pa.Array) -> Words:
        """Tokenize non-null texts into words. A combining mark belongs to the preceding letter."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        script = self.script.take(code_points, mode="clip")
        if (is_mark := script == _MARK).any():
            script = script[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
            ]
        boundaries = np.flatnonzero(script[1:] != script[:-1]) + 1
        is_word = script[boundaries[:-1]] != _NO_LETTER
        start = boundaries[:-1][is_word]
        length = np.diff(boundaries)[is_word]

        letters = self.lower.take(code_points[script != _NO_LETTER])
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(length) * 4),
            pa.py_buffer(letters),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(start), buffers
        ).dictionary_encode()
        vocab_idx = encoded.indices.to_numpy()
        vocab = encoded.dictionary
        vocab_offsets = np.frombuffer(vocab.buffers()[1], np.int64, len(vocab) + 1) // 4
        vocab_code_points = np.frombuffer(vocab.buffers()[2], "<u4", vocab_offsets[-1])

        text_starts = sizes_to_offsets([len(string) + 1 for string in strings]) + 1
        text_idx = np.repeat(
            np.arange(len(strings)), np.diff(np.searchsorted(start, text_starts))
        )
        return Words(
            text=text_idx,
            start=start - text_starts[text_idx],
            length=length,
            entry=vocab_idx,
            spelling=np.insert(vocab_code_points, vocab_offsets, ord(" ")),
            spaces=vocab_offsets + np.arange(len(vocab_offsets)),
            entry_script=self.script[vocab_code_points[vocab_offsets[:-1]]],
        )


@cache
def unicode_alphabet() -> Alphabet:
    """Return the Unicode lookup tables (about 1 MB), built once and serialized with the tasks."""
    characters = list(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
    category = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script = np.full(_LETTER_CODE_POINT_LIMIT, _OTHER_SCRIPT, np.uint8)
    for script_code, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = script_code
    script[category != "L"] = _NO_LETTER
    script[category == "M"] = _MARK
    lower = np.array([ord(character.lower()[0]) for character in characters], "<u4")
    return Alphabet(script, lower)
