"""Cutting the Arrow batches of a task into pieces of a bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SLICE_BYTES = 2 << 20


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Runs of whole texts, null as empty, of at most ``slice_bytes``; a longer text is alone."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(texts):
        limit = slice_bytes + (ends[first - 1] if first else 0)
        after = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts[first:after]
        first = after
    # A worker outlives its task, and would otherwise keep the most that it ever used.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column with one value per text, from a function of :func:`text_slices`.

    Bytes that are not UTF-8 count as U+FFFD. The column is declared nondeterministic only so that
    a filter on it does not compute it twice.
    """

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(part) for part in iter_text_slices(texts, slice_bytes)]
        )

    return arrow_udf(over_slices, result_type).asNondeterministic()(
        make_valid_utf8(text)
    )


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by a non-null key so that no group is split.

    Each batch comes with the borders of its groups, from 0 up to its length.
    """
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        changes = [pc.not_equal(rows[name][1:], rows[name][:-1]) for name in key]
        borders = np.flatnonzero(np.r_[True, np.any(changes, axis=0)])
        if len(borders) > 1:
            yield rows[: borders[-1]], borders
        unfinished = rows[borders[-1] :]
    if unfinished:
        yield unfinished, np.array([0, len(unfinished)])


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """One row per vector, padded with zeros to ``width``."""
    sizes = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < sizes[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]
