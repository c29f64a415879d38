"""Batched Viterbi decoding with a constant penalty for every label change."""

import numpy as np

from shelfline.llm.batches import sizes_to_offsets


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each item's label on the Viterbi path of its sequence.

    ``scores`` has one row per label and one column per item, with sequences of the given
    ``lengths`` concatenated. Every item needs a finite score for at least one label. Ties go to the
    lower label index.
    """
    starts = sizes_to_offsets(lengths)[:-1]
    relative_scores = _forward_pass(scores, lengths, starts, penalty)

    # The best path to a label switched from the top-scoring label at the last item where it trailed
    # by more than the penalty. Backtracking therefore takes one step per span rather than per item.
    item_idx = np.arange(scores.shape[1], dtype=np.int32)
    last_switch = np.maximum.accumulate(
        np.where(relative_scores < -penalty, item_idx, -1), axis=1
    )
    span_labels = np.full(len(item_idx), -1)
    seq_start = starts[lengths > 0]
    span_end = (starts + lengths - 1)[lengths > 0]
    while len(span_end):
        label = relative_scores[:, span_end].argmax(axis=0)
        span_start = np.maximum(last_switch[label, span_end] + 1, seq_start)
        span_labels[span_start] = label
        unfinished = span_start > seq_start
        seq_start = seq_start[unfinished]
        span_end = span_start[unfinished] - 1
    return span_labels[np.maximum.accumulate(np.where(span_labels >= 0, item_idx, 0))]


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, starts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score for each label and item, relative to the best label at that item.

    Items are packed by position, longest sequence first, so each step is vectorized over sequences.
    """
    position = np.arange(scores.shape[1]) - np.repeat(starts, lengths)
    step_offsets = sizes_to_offsets(np.bincount(position))
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_offsets[position] + np.repeat(length_rank, lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for begin, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        current = path_scores[:, begin:end]
        current += np.maximum(previous[:, : end - begin], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return path_scores.take(packed_idx, axis=1)
