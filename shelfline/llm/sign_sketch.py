"""16-byte sketches of the signs of rotated coordinates, used to filter out dissimilar vectors.

Two vectors differ in any given sign with probability equal to their angle divided by pi. See
Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
"""

from math import acos, ceil, comb, pi

import numpy as np
import pyarrow as pa

from shelfline.llm.cross_polytope import rotate

SKETCH_BITS = 128


def compute_sketches(vectors: np.ndarray, rng: np.random.Generator) -> pa.Array:
    """Return a binary sketch per vector. Sketches are only comparable if built with the same seed."""
    rotated = np.hstack(
        [rotate(vectors, rng) for _ in range(ceil(SKETCH_BITS / vectors.shape[1]))]
    )
    packed = pa.py_buffer(np.packbits(rotated[:, :SKETCH_BITS] > 0).tobytes())
    sketches = pa.Array.from_buffers(
        pa.binary(SKETCH_BITS // 8), len(vectors), [None, packed]
    )
    return sketches.cast(pa.binary())


def unpack_signs(sketches: pa.Array) -> np.ndarray:
    """Unpack each sketch into a row of 1 and -1 values."""
    bits = np.unpackbits(np.frombuffer(b"".join(sketches.to_pylist()), np.uint8))
    return bits.reshape(-1, SKETCH_BITS).astype(np.float32) * 2 - 1


def sign_product_threshold(min_cosine: float, miss_chance: float) -> int:
    """Return the threshold for the dot product of two sign vectors.

    A pair with similarity ``min_cosine`` falls below it with probability at most ``miss_chance``.
    """
    flip_prob, tail_prob = acos(min_cosine) / pi, 0.0
    for flips in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            comb(SKETCH_BITS, flips)
            * flip_prob**flips
            * (1 - flip_prob) ** (SKETCH_BITS - flips)
        )
        if tail_prob > miss_chance:
            return SKETCH_BITS - 2 * flips
    return SKETCH_BITS
