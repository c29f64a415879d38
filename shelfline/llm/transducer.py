"""A minimal acyclic finite-state transducer mapping byte strings to their lexicographic ordinals.

Keys share states for common prefixes and suffixes. Each arc outputs the number of keys it skips,
so the outputs along a key's path sum to the number of smaller keys.
"""

import io
import struct
from array import array
from bisect import bisect_left
from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfline.llm.byte_words import flatten_to_bytes

ABSENT = -1

# One vectorized step costs about as much as this many single-key steps.
_MIN_VECTORIZED_KEYS = 16

# A state's signature is a final/non-final flag, followed by the byte and target of each arc.
_NOT_FINAL, _FINAL, _ARC = b"\0", b"\1", "<Bi"


class Transducer(NamedTuple):
    """An array-backed transducer whose last state is the start state.

    ``arcs`` holds ``state * 256 + byte`` in ascending order.
    """

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    is_final: np.ndarray

    def ordinals(self, keys: pa.Array) -> np.ndarray:
        """Return each key's zero-based ordinal, or ``ABSENT`` if it is not found.

        The lookup is vectorized, one byte per step, until so few keys remain that a scalar loop is
        faster. In scripts written without spaces, those remaining keys may be whole paragraphs.
        """
        data, offsets = flatten_to_bytes(keys)
        result = np.full(len(keys), ABSENT)
        row, pos, end = np.arange(len(keys)), offsets[:-1], offsets[1:]
        state = np.full(len(keys), len(self.is_final) - 1)
        ordinal = np.zeros(len(keys), np.int64)
        while len(row) >= _MIN_VECTORIZED_KEYS and len(self.arcs) and len(data):
            at_end = pos == end
            accepted = at_end & self.is_final[state]
            result[row[accepted]] = ordinal[accepted]
            arc_key = state << 8 | data.take(pos, mode="clip")
            arc = np.searchsorted(self.arcs, arc_key)
            active = np.flatnonzero(
                (self.arcs.take(arc, mode="clip") == arc_key) & ~at_end
            )
            row, pos, end, arc = row[active], pos[active] + 1, end[active], arc[active]
            state = self.targets[arc].astype(np.int64)
            ordinal = ordinal[active] + self.outputs[arc]
        suffixes = (data[start:stop].tobytes() for start, stop in zip(pos, end))
        result[row] = list(map(self._walk, suffixes, state.tolist(), ordinal.tolist()))
        return result

    def to_bytes(self) -> bytes:
        """Serialize the arrays to a single binary value that can be stored in a table."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Transducer":
        """Deserialize the output of :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def _walk(self, suffix: bytes, state: int, ordinal: int) -> int:
        arcs, targets, outputs = map(
            memoryview, (self.arcs, self.targets, self.outputs)
        )
        for byte in suffix:
            arc = bisect_left(arcs, arc_key := state << 8 | byte)
            if arc == len(arcs) or arcs[arc] != arc_key:
                return ABSENT
            state = targets[arc]
            ordinal = ordinal + outputs[arc]
        return ordinal if self.is_final[state] else ABSENT


def build_transducer(sorted_keys: Iterable[bytes]) -> Transducer:
    """Build a transducer from strictly increasing keys, minimising it incrementally.

    The full trie is never built: only the states on the most recent key's path are mutable. When
    the next key diverges, the states beyond the common prefix are frozen, and each is replaced by
    an equivalent state if one is already registered.
    """
    registry: dict[bytes, int] = {}
    states, path, prev_key = _StateTable(), [_NOT_FINAL], None

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            if (signature := path.pop()) not in registry:
                registry[signature] = states.add(signature)
            path[-1] += struct.pack(_ARC, prev_key[len(path) - 1], registry[signature])

    for key in sorted_keys:
        if prev_key is not None and key <= prev_key:
            raise ValueError(
                f"keys must rise strictly, but {key!r} follows {prev_key!r}"
            )
        prefix_len = len(commonprefix([prev_key or b"", key]))
        freeze_suffix(prefix_len)
        path += [_NOT_FINAL] * (len(key) - prefix_len)
        path[-1], prev_key = _FINAL, key
    freeze_suffix(0)
    states.add(path[0])
    return states.transducer()


class _StateTable:
    """Frozen states in flat arrays. Each is added after its targets, so its outputs are known."""

    def __init__(self):
        self.arcs = array("q")
        self.targets = array("i")
        self.outputs = array("i")
        self.is_final = array("b")
        self.keys_below = array("i")

    def add(self, signature: bytes) -> int:
        state_id = len(self.is_final)
        key_count = signature[0]
        for byte, target in struct.iter_unpack(_ARC, signature[1:]):
            self.arcs.append(state_id << 8 | byte)
            self.targets.append(target)
            self.outputs.append(key_count)
            key_count += self.keys_below[target]
        self.is_final.append(signature[0])
        self.keys_below.append(key_count)
        return state_id

    def transducer(self) -> Transducer:
        arcs, targets, outputs = map(
            np.asarray, (self.arcs, self.targets, self.outputs)
        )
        return Transducer(arcs, targets, outputs, np.asarray(self.is_final, bool))
