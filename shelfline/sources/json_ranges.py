"""Task-side scanning of a single byte range of a JSON file.

In isolation, a range cannot determine its starting depth or whether it starts inside a string, so
it first reports a state delta for both quote states. Once its initial state is resolved, it is
split into segments at the commas and brackets at or above record level. A segment belongs to the
range that contains its leading delimiter, so a range reads past its end to finish its last segment.
"""

import json
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_OFFSET = -1

# A single record must fit in task memory. Records are passed to Spark in batches of about _RUN_BYTES.
LARGEST_PIECE_BYTES = 256 << 20
_RUN_BYTES = 256 << 10

_WHITESPACE = b" \t\r\n"
_QUOTE, _BACKSLASH, _COMMA, _ARRAY, _ARRAY_END, _OBJECT, _OBJECT_END = b'"\\,[]{}'
_END_OF_FILE = 0
_IS_DELIMITER = np.isin(np.arange(256), list(b'",[]{}'))
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


class ByteRange(NamedTuple):
    """A byte range and the parser state at its start, as resolved so far.

    ``level`` is the nesting depth of records: 1 in a top-level array, 2 in a wrapped one.
    ``container`` is the offset of the bracket that last opened that depth, and ``bracket`` its type.
    """

    start: int
    end: int
    in_string: int = 0
    depth: int = 0
    level: int = 1
    container: int = NO_OFFSET
    bracket: int = _ARRAY
    records_before: int = 0


class StateDelta(NamedTuple):
    """A range's quote parity, depth change per initial quote state, and first non-whitespace byte."""

    flips: int
    rise_from_outside: int
    rise_from_inside: int
    first_byte: int


class RangeOutline(NamedTuple):
    """A range's record-level item count, last opened container, and two candidate record arrays.

    The candidates are its first array and its last array keyed "data". Each is described by its
    offset and the number of items that precede it in the range.
    """

    items: int
    container: int
    bracket: int
    first_array: int
    before_first: int
    data_array: int
    before_data: int


class _Segments(NamedTuple):
    """Segment ``i`` has depth ``depths[i]`` and lies between delimiters ``i`` and ``i + 1``.

    ``marks`` holds the delimiter bytes and ``places`` their positions in ``data``.
    """

    offset: int
    data: bytes
    places: np.ndarray
    marks: np.ndarray
    depths: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        return self.data[self.places[first] + 1 : self.places[last + 1]]


def effect(file: pa.NativeFile, part: ByteRange) -> Iterator[StateDelta]:
    """Yield the state delta that a prefix scan uses to resolve each range's initial state."""
    start = _find_safe_boundary(file, part.start)
    end = _find_safe_boundary(file, part.end)
    data = file.read_at(end - start, start)
    _, delimiters = _find_unescaped_delimiters(data)
    quote_counts = np.cumsum(delimiters == _QUOTE)
    depth_deltas = [
        int(_DEPTH_DELTA[delimiters[quote_counts % 2 == parity]].sum())
        for parity in (0, 1)
    ]
    yield StateDelta(
        int(quote_counts[-1:].sum() % 2),
        *depth_deltas,
        next(iter(data.lstrip(_WHITESPACE)), NO_OFFSET),
    )


def outline(file: pa.NativeFile, part: ByteRange) -> Iterator[RangeOutline]:
    """Yield the outline that a prefix scan uses to locate the record array and number its records."""
    segments = _split_segments(file, part)
    is_item = segments.depths == part.level
    opener_indices = np.flatnonzero(is_item & (_DEPTH_DELTA[segments.marks[:-1]] > 0))
    container = [
        (segments.offset + segments.places[i], segments.marks[i])
        for i in opener_indices[-1:]
    ]

    array_keys = np.flatnonzero(
        ~is_item & (segments.depths == 1) & (segments.marks[1:] == _ARRAY)
    )
    data_keys = [
        i
        for i in array_keys
        if _try_parse_json(b"{%b 0}" % segments.text(i, i)) == {"data": "0"}
    ]
    items_before = np.cumsum(is_item)
    first_array, data_array = (
        (
            (
                segments.offset + segments.places[indices[0] + 1],
                items_before[indices[0]],
            )
            if len(indices)
            else (NO_OFFSET, 0)
        )
        for indices in (array_keys[:1], data_keys[-1:])
    )
    last_container = container[0] if container else (NO_OFFSET, _ARRAY)
    yield RangeOutline(
        *map(int, (is_item.sum(), *last_container, *first_array, *data_array))
    )


def record_runs(
    file: pa.NativeFile, part: ByteRange, array: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(preceding record count, JSON array)`` batches from the array at offset ``array``.

    Spark parses the batches. All other segments are validated here, and a syntax error yields a
    deliberately malformed batch.
    """
    segments = _split_segments(file, part)
    leading = segments.marks[:-1]
    trailing = segments.marks[1:]
    is_item = segments.depths == part.level
    opener_index = np.maximum.accumulate(
        np.where(
            is_item & (_DEPTH_DELTA[leading] > 0), np.arange(len(leading)), NO_OFFSET
        )
    )
    container = np.where(
        opener_index >= 0,
        segments.offset + segments.places[opener_index],
        part.container,
    )
    bracket = np.where(
        is_item,
        np.where(opener_index >= 0, leading[opener_index], part.bracket),
        _OBJECT,
    )
    is_record = is_item & (container == array) & np.isin(trailing, (_COMMA, _ARRAY_END))
    for i in np.flatnonzero(is_record & (leading == _ARRAY) & (trailing == _ARRAY_END)):
        is_record[i] = bool(segments.text(i, i).strip(_WHITESPACE))

    for i in np.flatnonzero(~is_record):
        if segments.depths[i] > 0:
            is_valid = _is_valid_segment(
                bracket[i], leading[i], segments.text(i, i), trailing[i]
            )
        else:
            is_valid = trailing[i] == _END_OF_FILE and not segments.text(i, i).strip(
                _WHITESPACE
            )
        if not is_valid:
            yield 0, b"["
            return
    record_indices = np.flatnonzero(is_record)
    split_points = (
        np.flatnonzero(np.diff(segments.places[record_indices] // _RUN_BYTES)) + 1
    )
    item_counts = np.cumsum(is_item)
    for batch in np.split(record_indices, split_points) if len(record_indices) else ():
        yield part.records_before + int(
            item_counts[batch[0]]
        ) - 1, b"[%b]" % segments.text(batch[0], batch[-1])


def _find_safe_boundary(file: pa.NativeFile, offset: int) -> int:
    """Advance the offset until it does not follow a backslash, so no escape sequence is split."""
    while 0 < offset < file.size():
        chunk = file.read_at(min(4096, file.size() - offset), offset - 1)
        offset += (backslash_count := len(chunk) - len(chunk.lstrip(b"\\")))
        if backslash_count < len(chunk):
            break
    return offset


def _find_unescaped_delimiters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and byte values of all unescaped quotes, commas and brackets."""
    values = np.frombuffer(data, np.uint8)
    is_delimiter = np.append(_IS_DELIMITER[values], False)
    backslashes = np.flatnonzero(values == _BACKSLASH)
    run_start = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    is_delimiter[backslashes[(backslashes - run_start) % 2 == 0] + 1] = False
    positions = np.flatnonzero(is_delimiter)
    return positions, values[positions]


def _split_segments(file: pa.NativeFile, part: ByteRange) -> _Segments:
    start = _find_safe_boundary(file, part.start)
    end = _find_safe_boundary(file, part.end)
    lookahead = _RUN_BYTES
    while True:
        data = file.read_at(min(end + lookahead, file.size()) - start, start)
        positions, delimiters = _find_unescaped_delimiters(data)
        is_structural = (delimiters != _QUOTE) & (
            np.cumsum(delimiters == _QUOTE) % 2 == part.in_string
        )
        positions = positions[is_structural]
        delimiters = delimiters[is_structural]
        depths = part.depth + np.cumsum(_DEPTH_DELTA[delimiters])
        is_boundary = depths + (_DEPTH_DELTA[delimiters] < 0) <= part.level
        positions = positions[is_boundary]
        delimiters = delimiters[is_boundary]
        depths = depths[is_boundary]
        num_segments = int(np.searchsorted(positions, end - start))
        if (
            num_segments == 0
            or num_segments < len(positions)
            or start + len(data) == file.size()
        ):
            positions = np.append(positions, len(data))
            delimiters = np.append(delimiters, _END_OF_FILE)
            return _Segments(
                start,
                data,
                positions[: num_segments + 1],
                delimiters[: num_segments + 1],
                depths[:num_segments],
            )
        if lookahead >= LARGEST_PIECE_BYTES:
            raise ValueError(
                f"the value after byte {start + positions[-1]} is too large to read"
            )
        lookahead *= 4


def _is_valid_segment(bracket: int, before: int, text: bytes, after: int) -> bool:
    """Check that a segment is valid between its delimiters by parsing it in a minimal container."""
    placeholder, closing_bracket = (
        (b"0", b"]") if bracket == _ARRAY else (b'"":0', b"}")
    )
    prefixes = {1: b"", 0: placeholder + b",", -1: placeholder + b" "}
    suffixes = {
        1: b" 0" + closing_bracket,
        0: b"," + placeholder + closing_bracket,
        -1: bytes([after]),
    }
    document = (
        bytes([bracket])
        + prefixes[_DEPTH_DELTA[before]]
        + text
        + suffixes[_DEPTH_DELTA[after]]
    )
    return after != _END_OF_FILE and _try_parse_json(document) is not None


def _try_parse_json(text: bytes):
    """Parse strict JSON, keeping integers as strings. Return None if parsing fails."""
    try:
        return json.loads(
            text.decode(errors="replace"), parse_int=str, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None
