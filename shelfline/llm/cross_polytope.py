"""Multiprobe cross-polytope LSH for angular distance.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (2015). Each vector is rotated and then hashed to the nearest signed coordinate axis.
"""

from math import ceil, log, sqrt
from typing import NamedTuple

import numpy as np

_ROTATION_PASSES = 3

# Below this width, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_WIDTH = 32

_CALIBRATION_PAIRS = 2000

# Minimum median cosine between unrelated vectors that indicates a shared direction (anisotropy),
# and the minimum sample size needed to estimate it.
_SHARED_COSINE, _LEAST_SAMPLE = 0.3, 256


class CrossPolytopeHash(NamedTuple):
    """LSH with ``tables`` tables of ``2**bits`` buckets, for vectors padded to ``width`` (a power of two)."""

    width: int
    bits: int
    probes: int
    tables: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table.

        The vector's own bucket comes first, followed by those most likely to contain its neighbours.
        """
        return np.stack(
            [self._probe(vectors, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Concatenate cross-polytope hashes into ``bits``-bit keys; the last may use fewer coordinates.

        A probe's cost is the sum of squared gaps between the nearest axes and those it uses instead.
        """
        rng = np.random.default_rng([self.seed, table_index])
        keys = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            num_axes = min(self.width, 1 << (remaining_bits - 1))
            rotated = rotate(vectors, rng)[:, :num_axes]
            projections = np.hstack([rotated, -rotated])
            vertices, gaps = _k_smallest(
                projections.max(axis=1, keepdims=True) - projections, self.probes
            )
            keys = (keys[:, :, None] * 2 * num_axes + vertices[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(vectors), -1
            )
            best_indices, costs = _k_smallest(costs, self.probes)
            keys = np.take_along_axis(keys, best_indices, axis=1)
        return keys


def shared_bucket_mask(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    """Return a mask of the probes, along the last axis, whose bucket the other vector also probes."""
    return (probes[..., :, None] == other_probes[..., None, :]).any(axis=-1)


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width that vectors are padded to before rotation."""
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def tune_hash(
    dimensions: int,
    min_buckets: int,
    min_cosine: float,
    recall: float,
    probes: int,
    seed: int,
) -> CrossPolytopeHash:
    """Build a hash with at least ``min_buckets`` buckets and enough tables to reach ``recall``.

    The collision rate of a single table is estimated on random pairs with a cosine similarity of
    exactly ``min_cosine``. Random rotations make the estimate independent of the data, and more
    similar pairs collide more often.
    """
    width = padded_width(dimensions)
    bits = max(width.bit_length(), (min_buckets - 1).bit_length())
    single_table = CrossPolytopeHash(width, bits, min(probes, width), 1, seed)

    left, noise = np.random.default_rng(seed).normal(
        size=(2, _CALIBRATION_PAIRS, width)
    )
    left = normalize_rows(left)
    orthogonal = normalize_rows(
        noise - left * (left * noise).sum(axis=1, keepdims=True)
    )
    right = min_cosine * left + sqrt(1 - min_cosine**2) * orthogonal
    left_probes = single_table.buckets(left)[:, 0]
    right_probes = single_table.buckets(right)[:, 0]
    num_collisions = shared_bucket_mask(left_probes, right_probes).any(axis=1).sum()
    miss_rate = 1 - (num_collisions + 1) / (_CALIBRATION_PAIRS + 2)
    return single_table._replace(tables=ceil(log(1 - recall) / log(miss_rate)))


def choose_hash_origin(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, float]:
    """Return the point to center vectors on before hashing, and the adjusted cosine threshold.

    Real embeddings often share a direction, which skews them into a few buckets. Mean-centering
    spreads them out while preserving the distance between similar pairs. The adjusted threshold
    holds for all but the 5% of vectors closest to the mean. If centering has no clear benefit, the
    zero vector and the original threshold are returned.
    """
    origin = np.zeros(sample.shape[1])
    if len(sample) < _LEAST_SAMPLE:
        return origin, min_cosine
    mean = sample.mean(axis=0)
    cosines = sample @ sample.T
    sq_distance_p5 = np.quantile(np.square(sample - mean).sum(axis=1), 0.05)
    unrelated_cosines = cosines[cosines < min_cosine]
    if (
        sq_distance_p5 < 2 * (1 - min_cosine)
        or np.median(np.r_[unrelated_cosines, 0]) < _SHARED_COSINE
    ):
        return origin, min_cosine
    return mean, 1 - (1 - min_cosine) / max(sq_distance_p5, 1e-12)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first so that squaring cannot overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a pseudo-random rotation using repeated random sign flips and fast Hadamard transforms."""
    num_vectors, width = vectors.shape
    coordinates = np.array(vectors.T, order="C")
    for _ in range(_ROTATION_PASSES):
        coordinates *= rng.choice([-1, 1], (width, 1)) / sqrt(width)
        for level in range(width.bit_length() - 1):
            halves = coordinates.reshape(-1, 2, num_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return coordinates.T


def _k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(values, axis=1)[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
