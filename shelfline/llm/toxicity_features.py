"""Features for the toxicity classifier: hashed unigrams and bigrams, votes and lexicon matches."""

from collections.abc import Sequence

import numpy as np

from shelfline.llm.checksums import crc32
from shelfline.llm.factorization import SparseRows
from shelfline.llm.terms import matches_any
from shelfline.llm.voters import MAX_VOTERS
from shelfline.llm.words import Words

WORD_BUCKETS = 1 << 18
FIRST_VOTE = WORD_BUCKETS
DENSITY = WORD_BUCKETS + MAX_VOTERS
WORST_PASSAGE, WIDTH = DENSITY + 1, DENSITY + 2

PAIR_MULTIPLIER = 1_000_003
PASSAGE_WORDS = 200

# A text's n-gram features are normalised to this sum, so length alone never changes a score.
WORD_FEATURE_SCALE = 8

# Lexicon features are scaled up so that the signal shared by all terms outweighs per-term noise.
LEXICON_FEATURE_SCALE = 4


def extract_toxicity_features(
    words: Words, votes: np.ndarray, lexicon: Sequence[str]
) -> SparseRows:
    """Build one sparse feature row per text. ``votes`` holds one bitmask per text.

    Matches of all ``lexicon`` terms are aggregated into two features: their density in the whole
    text, and their maximum count in any sliding window, which additional text cannot dilute.
    """
    text_idx, voter_idx = np.nonzero(votes[:, None] >> np.arange(MAX_VOTERS) & 1)
    vote_features = (text_idx, FIRST_VOTE + voter_idx, np.ones(len(voter_idx)))
    lexicon_features = _lexicon_features(words, len(votes), lexicon)
    return SparseRows.of(
        len(votes), [_hashed_word_features(words), vote_features, *lexicon_features]
    )


def _hashed_word_features(words: Words) -> tuple[np.ndarray, ...]:
    unigram_hashes = crc32(words.vocabulary()).astype(np.int64)[words.entry]
    is_same_text = words.text[1:] == words.text[:-1]
    bigram_hashes = (unigram_hashes[:-1] * PAIR_MULTIPLIER + unigram_hashes[1:])[
        is_same_text
    ]
    ngram_text_idx = np.r_[words.text, words.text[1:][is_same_text]]
    flat_idx = (
        ngram_text_idx * WORD_BUCKETS
        + np.r_[unigram_hashes, bigram_hashes] % WORD_BUCKETS
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    (text_idx, bucket), weight = np.divmod(flat_idx, WORD_BUCKETS), np.log1p(counts)
    return (
        text_idx,
        bucket,
        WORD_FEATURE_SCALE * weight / np.bincount(text_idx, weight)[text_idx],
    )


def _lexicon_features(
    words: Words, num_texts: int, lexicon: Sequence[str]
) -> list[tuple[np.ndarray, ...]]:
    match_idx = np.flatnonzero(matches_any(words.vocabulary(), lexicon)[words.entry])
    text_idx = words.text[match_idx]
    word_counts = np.maximum(np.bincount(words.text, minlength=num_texts), 1)
    density_pct = 100 * np.bincount(text_idx, minlength=num_texts) / word_counts

    positions = match_idx + text_idx * PASSAGE_WORDS
    max_window_counts = np.zeros(num_texts)
    window_counts = np.searchsorted(positions, positions + PASSAGE_WORDS) - np.arange(
        len(match_idx)
    )
    np.maximum.at(max_window_counts, text_idx, window_counts)
    features = {DENSITY: density_pct, WORST_PASSAGE: max_window_counts}
    rows = np.arange(num_texts)
    return [
        (rows, np.full(num_texts, col), LEXICON_FEATURE_SCALE * np.log1p(v))
        for col, v in features.items()
    ]
