"""Vectorized CRC-32 for batches of short strings, with support for incremental updates."""

import zlib

import numpy as np
import pyarrow as pa

from shelfline.llm.byte_words import flatten_to_bytes

# Lookup table of the register value after feeding each byte into a zeroed register.
_CRC32_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)

# Strings up to this length are vectorized, one byte position per step. Longer strings are rare and
# fall back to one zlib call each.
_MAX_VECTORIZED_BYTES = 48


def crc32(strings: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each non-null string."""
    return extend_crc32(
        np.zeros(len(strings), np.uint32), strings, np.arange(len(strings))
    )


def extend_crc32(
    checksums: np.ndarray, strings: pa.Array, indices: np.ndarray
) -> np.ndarray:
    """Return each ``checksums[i]`` updated with the bytes of ``strings[indices[i]]``."""
    data, offsets = flatten_to_bytes(strings)
    lengths = np.minimum(np.diff(offsets), _MAX_VECTORIZED_BYTES + 1).astype(np.uint8)[
        indices
    ]
    sort_order = np.argsort(lengths, kind="stable")
    cumulative_counts = np.cumsum(
        np.bincount(lengths, minlength=_MAX_VECTORIZED_BYTES + 1)
    )
    num_short = cumulative_counts[_MAX_VECTORIZED_BYTES]

    register = ~checksums[sort_order]
    starts = offsets[indices[sort_order]]
    for pos, num_done in enumerate(cumulative_counts[cumulative_counts < num_short]):
        register[num_done:num_short] = _update_register(
            register[num_done:num_short], data[pos:].take(starts[num_done:num_short])
        )
    updated = np.empty_like(register)
    updated[sort_order] = ~register
    for row in sort_order[num_short:]:
        start, end = offsets[indices[row] : indices[row] + 2]
        updated[row] = zlib.crc32(data[start:end], int(checksums[row]))
    return updated


def append_byte(checksums: np.ndarray, byte: int) -> np.ndarray:
    """Return every checksum updated with the same byte."""
    return ~_update_register(~checksums, np.uint8(byte))


def _update_register(register: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _CRC32_TABLE.take(register.astype(np.uint8) ^ byte) ^ (register >> 8)
