"""Toxicity voters: lexicon and regex labelling functions that either fire on a text or abstain."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.terms import matches_any
from shelfline.llm.words import Words

# Priors for a voter's ``leaning``, as log odds of "toxic". The label model then refines them.
TOXIC, SUSPECT, CLEAN = 3.5, 0.5, -1.5

# A text's votes are stored as a bitmask in a signed 64-bit integer.
MAX_VOTERS = 63


class Lexicon(NamedTuple):
    """Fires if at least ``min_uses`` words, and ``min_share`` of all words, match its terms."""

    name: str
    leaning: float
    terms: str
    min_uses: int = 1
    min_share: float = 0.0


class Pattern(NamedTuple):
    """Fires if its regular expression (RE2 syntax) matches anywhere in the text."""

    name: str
    leaning: float
    regex: str


Voter = Lexicon | Pattern

# Common abusive words and phrases in English, German, French and Spanish, plus non-toxic signals.
DEFAULT_VOTERS: tuple[Voter, ...] = (
    Lexicon(
        "insults",
        TOXIC,
        "idiot* moron* imbecil* stupid* dumbass* cretin* loser losers jerk",
    ),
    Lexicon(
        "contempt",
        TOXIC,
        "worthless pathetic disgusting despicable repulsive contemptible",
    ),
    Lexicon("dehumanising", TOXIC, "scum scumbag* vermin subhuman* filth trash"),
    Lexicon(
        "profanity",
        TOXIC,
        "fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard*",
    ),
    Lexicon(
        "german",
        TOXIC,
        "arschloch* dummkopf* vollidiot* trottel* abschaum scheiß* wichser*",
    ),
    Lexicon(
        "french",
        TOXIC,
        "connard* connasse* salaud* salope* abruti* crétin* imbécile* merde",
    ),
    Lexicon(
        "spanish",
        TOXIC,
        "gilipollas estúpid* imbécil* cabrón pendej* mierda escoria puta",
    ),
    Pattern(
        "mockery",
        TOXIC,
        r"(?i)you(?:'re| are) (?:such )?an? (?:clown|joke|fool|disgrace)",
    ),
    Pattern(
        "threat", TOXIC, r"(?i)(?:will|'ll|gonna) (?:kill|hurt|beat) you|kill yourself"
    ),
    Pattern("dismissal", SUSPECT, r"(?i)shut up|go to hell|drop dead|nobody likes you"),
    Pattern(
        "masked profanity",
        TOXIC,
        r"(?i)f[*#@]{1,2}c?k|sh[*#!1]t |b[*#!1]tch|a[$*]{2}hole",
    ),
    Pattern("shouting", SUSPECT, r"(?:[A-Z]{3,}[ !,.]+){4}"),
    Pattern("exclaiming", SUSPECT, r"[!?]{3}"),
    Lexicon(
        "courtesy", CLEAN, "please thanks thank sincerely danke bitte merci gracias"
    ),
    Pattern(
        "legal notice", CLEAN, r"(?i)licensed under|all rights reserved|copyright \(c\)"
    ),
)


def compute_vote_masks(
    texts: pa.Array, words: Words, voters: Sequence[Voter]
) -> np.ndarray:
    """Return one bitmask per text, with bit ``i`` set if voter ``i`` fires."""
    vocabulary = words.vocabulary()
    word_counts = np.bincount(words.text, minlength=len(texts))
    match_counts = {}
    for terms in {voter.terms for voter in voters if isinstance(voter, Lexicon)}:
        is_match = matches_any(vocabulary, terms.split())
        text_idx = (
            words.text[is_match[words.entry]] if is_match.any() else words.text[:0]
        )
        match_counts[terms] = np.bincount(text_idx, minlength=len(texts))

    votes = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, Lexicon):
            fires = match_counts[voter.terms] >= np.maximum(
                voter.min_uses, voter.min_share * word_counts
            )
        else:
            fires = np.asarray(pc.match_substring_regex(texts, voter.regex))
        votes[fires] |= 1 << bit
    return votes
