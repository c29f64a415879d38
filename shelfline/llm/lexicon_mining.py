"""Mine the terms that discriminate a class of texts.

Terms are learned from ``examples``: a bounded sample with a ``text`` and a ``target`` from 0 to 1.
Every word and stem in the sample is a candidate. Texts are processed on the executors; only the
counts of the discriminative terms are collected to the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from shelfline.llm.batches import map_texts, sizes_to_offsets, iter_text_slices
from shelfline.llm.terms import TermCounts, extract_terms, count_terms
from shelfline.llm.words import unicode_alphabet

# When scoring a term, its count in each text is capped at this value.
_MIN_EVIDENCE_COUNT = 3

# Penalty for one occurrence of a term in a negative example; it grows quadratically with the count.
_FALSE_POSITIVE_COST = 0.7


def find_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return the terms that occur mainly in positive examples, and in more than one, best first."""
    alphabet = unicode_alphabet()

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = batch["target"].to_numpy()
            for texts in iter_text_slices(batch["text"]):
                words = alphabet.split(texts)
                terms = extract_terms(words)
                text_idx, term_idx, counts = count_terms(words, terms)
                target = targets[text_idx]
                capped_counts = np.minimum(counts, _MIN_EVIDENCE_COUNT)
                metrics = (
                    target,
                    capped_counts * target - _false_positive_penalty(counts, target),
                )
                sums = [
                    np.bincount(term_idx, metric, len(terms)).astype(float)
                    for metric in metrics
                ]
                yield pa.record_batch([terms, *sums], ["term", "texts", "margin"])
                targets = targets[len(texts) :]

    partial_stats_df = examples.mapInArrow(
        compute_term_stats, "term string, texts double, margin double"
    )
    term_stats_df = partial_stats_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.round(F.sum("margin"), 6).alias("margin")
    )
    selected_df = term_stats_df.filter(
        f"texts > 1.25 AND margin > {_MIN_EVIDENCE_COUNT}"
    )
    specificity_order = [col("term").endswith("*"), -length("term"), "term"]
    return [
        row["term"]
        for row in selected_df.orderBy(desc("margin"), *specificity_order).collect()
    ]


def mine_lexicon(examples: DataFrame, min_coverage: float) -> list[str]:
    """Select a small set of discriminative terms that covers each positive example several times.

    Runs greedy set cover over :func:`find_discriminative_terms`. A word that merely co-occurs with
    the predictive ones has no marginal gain once those are selected, so it is excluded. A term's
    gain must exceed both what a single text can contribute and ``min_coverage`` occurrences per
    positive example.
    """
    terms = find_discriminative_terms(examples)
    (text_idx, term_idx, counts), targets = _collect_counts(examples, terms)
    penalties = np.bincount(
        term_idx, _false_positive_penalty(counts, targets[text_idx]), len(terms)
    )
    counts = np.minimum(counts, _MIN_EVIDENCE_COUNT)
    uncovered = 2 * _MIN_EVIDENCE_COUNT * targets
    lexicon = []
    min_gain = max(_MIN_EVIDENCE_COUNT, min_coverage * targets.sum())
    available = np.ones(len(terms), bool)
    while available.any():
        gains = np.bincount(
            term_idx, np.minimum(counts, uncovered[text_idx]), len(terms)
        )
        gains = (gains - penalties) * available
        if gains[best_idx := gains.argmax()] <= min_gain:
            break
        lexicon.append(terms[best_idx])
        available &= [not _terms_overlap(terms[best_idx], other) for other in terms]
        covered = term_idx == best_idx
        uncovered[text_idx[covered]] = np.maximum(
            uncovered[text_idx[covered]] - counts[covered], 0
        )
    return lexicon


def _false_positive_penalty(counts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (
        _FALSE_POSITIVE_COST
        * np.minimum(counts, _MIN_EVIDENCE_COUNT) ** 2
        * (1 - targets)
    )


def _terms_overlap(first: str, second: str) -> bool:
    """Return whether any word matches both terms."""
    pairs = ((first, second), (second, first))
    return first == second or any(
        a.endswith("*") and b.startswith(a[:-1]) for a, b in pairs
    )


def _collect_counts(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[TermCounts, np.ndarray]:
    """Collect each example's term counts and target to the driver."""
    alphabet = unicode_alphabet()
    vocabulary = pa.array(terms, pa.string())

    def count_batch(texts: pa.Array) -> pa.Array:
        text_idx, term_idx, counts = count_terms(alphabet.split(texts), vocabulary)
        offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))).astype(
            np.int32
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in (term_idx, counts)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["term", "uses"])

    counts_col = map_texts(
        "text", count_batch, "term array<long>, uses array<long>"
    ).alias("counts")
    counts_df = examples.select(counts_col, "target").select("counts.*", "target")
    term_lists, count_lists, targets = counts_df.toArrow().columns
    coo_arrays = (
        pc.list_parent_indices(term_lists),
        pc.list_flatten(term_lists),
        pc.list_flatten(count_lists),
    )
    return (
        TermCounts(*(np.asarray(column, np.int64) for column in coo_arrays)),
        targets.to_numpy(),
    )
