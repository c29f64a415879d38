"""Count terms in texts. A term is a lowercase word, or a stem with a wildcard such as ``idiot*``."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.words import Words

STEM_LENGTHS = (4, 5, 6, 7)


class TermCounts(NamedTuple):
    """A sparse document-term matrix: the count (``uses``) per ``text`` and ``term``, sorted by text."""

    text: np.ndarray
    term: np.ndarray
    uses: np.ndarray


def extract_terms(words: Words) -> pa.Array:
    """Return the distinct words and their stems of each length in ``STEM_LENGTHS``."""
    return (
        pa.concat_arrays(_words_and_stems(words.vocabulary(), STEM_LENGTHS))
        .drop_null()
        .unique()
    )


def count_terms(words: Words, terms: pa.Array) -> TermCounts:
    """Count the distinct ``terms`` per text. A word matches both itself and each of its stems."""
    stems = terms.filter(pc.ends_with(terms, "*"))
    stem_lengths = [length - 1 for length in pc.utf8_length(stems).unique().to_pylist()]
    composite_keys = []
    for word_forms in _words_and_stems(words.vocabulary(), stem_lengths):
        term_idx = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[words.entry]
        matches = np.flatnonzero(term_idx >= 0)
        composite_keys.append(words.text[matches] * len(terms) + term_idx[matches])
    distinct_keys, counts = np.unique(
        np.concatenate(composite_keys), return_counts=True
    )
    return TermCounts(*np.divmod(distinct_keys, max(len(terms), 1)), counts)


def matches_any(vocabulary: pa.Array, terms: Iterable[str]) -> np.ndarray:
    """Return a boolean mask of the vocabulary words that match any term, exactly or by stem."""
    pattern = "|".join(
        term[:-1] if term.endswith("*") else f"{term}$" for term in terms
    )
    return np.asarray(pc.match_substring_regex(vocabulary, f"^(?:{pattern or '$'})"))


def _words_and_stems(
    vocabulary: pa.Array, stem_lengths: Iterable[int]
) -> list[pa.Array]:
    """Return the words, then one array of stems per length, with null where a word is too short."""
    word_lengths = pc.utf8_length(vocabulary)

    def build_stems(length: int) -> pa.Array:
        wildcard = pc.if_else(pc.greater_equal(word_lengths, length), "*", None)
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), wildcard, ""
        )

    return [vocabulary, *map(build_stems, stem_lengths)]
