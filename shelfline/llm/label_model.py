"""A generative weak-supervision model that infers a latent binary label from noisy voters.

Each voter (labelling function) fires with a probability conditioned on the label, which models its
accuracy, and on at most one other voter, which models their correlation. The dependencies form a
Chow-Liu forest over the voters' mutual information given the label, so redundant voters are not
double-counted.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

UNKNOWN = -1

_EM_ITERATIONS = 30
_SMOOTHING = 0.5

# A dependency must explain at least this fraction of the entropy of the rarer of its two voters.
_MIN_DEPENDENCE = 0.05


class LabelModel(NamedTuple):
    """``firing[label, parent's vote, voter]`` is the vote probability; parent -1 marks a root."""

    prior: float
    parents: np.ndarray
    firing: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        vote_matrix = _unpack_votes(votes, len(self.parents))
        probs = self.firing[
            :, _parent_votes(vote_matrix, self.parents), np.arange(len(self.parents))
        ]
        log_lik_0, log_lik_1 = np.log(np.where(vote_matrix, probs, 1 - probs)).sum(
            axis=2
        )
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.prior / (1 - self.prior)))

    def precisions(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each voter's expected precision for label 1, or NaN if it never fires."""
        vote_counts = _unpack_votes(votes, len(self.parents)) * counts[:, None]
        with np.errstate(invalid="ignore"):
            return self.posterior(votes) @ vote_counts / vote_counts.sum(axis=0)


def fit_label_model(
    votes: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_log_odds: Sequence[float],
) -> LabelModel:
    """Fit the model by expectation maximisation on the ``votes`` bitmasks and their ``counts``.

    ``initial_log_odds`` has one value per voter and determines which class is label 1. Labels
    other than ``UNKNOWN`` are held fixed. If there are any, the unlabelled rows are down-weighted
    to at most the labelled rows' total weight, so a large corpus cannot overwhelm the known labels.
    """
    vote_matrix = _unpack_votes(votes, len(initial_log_odds))
    is_labelled = labels != UNKNOWN
    n_labelled = counts[is_labelled].sum()
    n_unlabelled = counts[~is_labelled].sum()
    weights = np.where(
        is_labelled,
        counts,
        counts * (n_labelled / n_unlabelled if 0 < n_labelled < n_unlabelled else 1.0),
    )

    def compute_responsibilities(probs: np.ndarray) -> np.ndarray:
        probs = np.where(is_labelled, labels, probs)
        return np.array([1 - probs, probs]) * weights

    responsibilities = compute_responsibilities(
        sigmoid(vote_matrix @ np.array(initial_log_odds) - 2.5)
        * vote_matrix.any(axis=1)
    )
    for _ in range(_EM_ITERATIONS):
        model = _m_step(
            vote_matrix,
            responsibilities,
            _build_dependency_forest(vote_matrix, responsibilities),
        )
        responsibilities = compute_responsibilities(model.posterior(votes))
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _unpack_votes(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(num_voters) & 1


def _parent_votes(vote_matrix: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return vote_matrix[:, parents] * (parents >= 0)


def _m_step(
    vote_matrix: np.ndarray, responsibilities: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Re-estimate the prior and the firing probabilities.

    Both labels are smoothed towards their pooled rate, so a voter that never fires is uninformative.
    """
    parent_mask = _parent_votes(vote_matrix, parents) == np.arange(2)[:, None, None]
    totals = np.einsum("yr,prv->ypv", responsibilities, parent_mask)
    vote_counts = np.einsum("yr,prv->ypv", responsibilities, parent_mask * vote_matrix)
    pooled_rate = (vote_counts.sum(axis=0) + 0.01) / (totals.sum(axis=0) + 0.02)
    firing_probs = (vote_counts + _SMOOTHING * pooled_rate) / (totals + _SMOOTHING)
    prior = (responsibilities[1].sum() + _SMOOTHING) / (
        responsibilities.sum() + 4 * _SMOOTHING
    )
    return LabelModel(prior, parents, firing_probs.clip(1e-12, 1 - 1e-12))


def _build_dependency_forest(
    vote_matrix: np.ndarray, responsibilities: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in a maximum spanning forest, built with Prim's algorithm."""
    outcomes = (vote_matrix, 1 - vote_matrix)
    mutual_info = np.zeros((vote_matrix.shape[1],) * 2)
    for weights in responsibilities:
        for first in outcomes:
            for second in outcomes:
                observed = (first.T * weights) @ second + 1e-12
                expected = np.outer(weights @ first, weights @ second) / (
                    weights.sum() + 1e-12
                )
                mutual_info += observed * np.log(observed / (expected + 1e-12))
    entropy = np.minimum.outer(mutual_info.diagonal(), mutual_info.diagonal())
    threshold = np.maximum(
        _MIN_DEPENDENCE * entropy, np.log(2 + responsibilities.sum())
    )
    mutual_info = np.where(mutual_info > threshold, mutual_info, 0)

    parents = np.full(len(mutual_info), -1)
    visited = np.zeros(len(mutual_info), bool)
    best_weight = np.zeros(len(mutual_info))
    for _ in parents:
        voter = np.where(visited, -1, best_weight).argmax()
        visited[voter] = True
        improved = ~visited & (mutual_info[voter] > best_weight)
        parents[improved], best_weight[improved] = voter, mutual_info[voter, improved]
    return parents
