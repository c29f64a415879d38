"""Parallel reader for a single JSON file of any size that preserves each record's exact position.

Spark reads a JSON array in a single task. This module splits the file into byte ranges and makes
three passes. The first two compute a small summary per range, from which prefix scans derive the
parser state at the start of each range; the third extracts the records. No task holds more than
one range plus one record in memory, and no record is shuffled or collected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.operators.records import parse_files
from shelfline.sources import json_ranges
from shelfline.sources.json_ranges import NO_OFFSET, StateDelta, RangeOutline, ByteRange
from shelfline.sources.storage import Location
from shelfline.sources.task_files import resolve_file_system

RANGE_BYTES = 16 << 20

_CHUNKS_PER_BATCH = 16


class UnusableFileError(Exception):
    """Raised when a file cannot be read as records. The message is a ``parse_files`` status."""


def read_array_file(file: Location, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the file as chunks of ``records``, each with a ``status`` and record offset (``before``).

    Records come from the top-level array, or from an object's "data" array, falling back to its
    first array. The file is valid only if every chunk is ``ok``. Errors detected before the records
    are parsed raise ``UnusableFileError``.
    """
    if not file.exists():
        raise UnusableFileError("missing")
    size = file.size()
    parallelism = file.spark.sparkContext.defaultParallelism
    split_size = max(min(range_bytes, ceil(size / parallelism)), 1)
    ranges = [
        ByteRange(start, min(start + split_size, size))
        for start in range(0, size or 1, split_size)
    ]

    ranges = resolve_start_states(
        ranges, _collect_range_summaries(file, ranges, json_ranges.effect, StateDelta)
    )
    ranges, array_offset = resolve_record_positions(
        ranges,
        _collect_range_summaries(file, ranges, json_ranges.outline, RangeOutline),
    )
    extract_chunks = partial(json_ranges.record_runs, array=array_offset)
    chunks = _map_ranges(file, ranges, extract_chunks, "before bigint, content binary")
    return parse_files(chunks.select("before", col("content").cast("string")))


def resolve_start_states(
    ranges: list[ByteRange], deltas: list[StateDelta]
) -> list[ByteRange]:
    """Compute the quote state and nesting depth at the start of each range (first prefix scan)."""
    root_byte = next(
        (delta.first_byte for delta in deltas if delta.first_byte != NO_OFFSET), None
    )
    if root_byte not in tuple(b"[{"):
        raise UnusableFileError("empty" if root_byte is None else "wrong_shape")
    resolved = []
    in_string = 0
    depth = 0
    level = 1 + b"[{".index(root_byte)
    for byte_range, delta in zip(ranges, deltas):
        resolved.append(
            byte_range._replace(in_string=in_string, depth=depth, level=level)
        )
        depth += delta.rise_from_inside if in_string else delta.rise_from_outside
        in_string ^= delta.flips
    if in_string or depth:
        raise UnusableFileError("corrupt")
    return resolved


def resolve_record_positions(
    ranges: list[ByteRange], outlines: list[RangeOutline]
) -> tuple[list[ByteRange], int]:
    """Count the records before each range and find their array's offset (second prefix scan)."""
    resolved = []
    arrays = []
    data_arrays = []
    item_count = 0
    container_state = {}
    for byte_range, outline in zip(ranges, outlines):
        resolved.append(
            byte_range._replace(records_before=item_count, **container_state)
        )
        if outline.first_array != NO_OFFSET:
            arrays.append((outline.first_array, item_count + outline.before_first))
        if outline.data_array != NO_OFFSET:
            data_arrays.append((outline.data_array, item_count + outline.before_data))
        if outline.container != NO_OFFSET:
            container_state = {
                "container": outline.container,
                "bracket": outline.bracket,
            }
        item_count += outline.items
    if ranges[0].level == 1:
        return resolved, container_state.get("container", NO_OFFSET)
    if not arrays:
        raise UnusableFileError("wrong_shape")
    array_offset, preceding_items = data_arrays[-1] if data_arrays else arrays[0]
    return [
        byte_range._replace(records_before=byte_range.records_before - preceding_items)
        for byte_range in resolved
    ], array_offset


def _collect_range_summaries(
    file: Location, ranges: list[ByteRange], summarize: Callable, summary_type: type
) -> list:
    columns_ddl = ", ".join(f"{name} bigint" for name in summary_type._fields)
    rows = sorted(_map_ranges(file, ranges, summarize, columns_ddl).collect())
    return [summary_type(*row[1:]) for row in rows]


def _map_ranges(
    file: Location, ranges: list[ByteRange], scan: Callable, columns_ddl: str
) -> DataFrame:
    """Run ``scan`` on each range in its own task, prefixing output rows with the range's ``start``."""
    spark, uri = file.spark, str(file.qualified())
    broadcast_ranges = spark.sparkContext.broadcast(
        [tuple(byte_range) for byte_range in ranges]
    )
    schema = StructType.fromDDL(f"start bigint, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(uri)
        task_ranges = [
            ByteRange(*broadcast_ranges.value[index])
            for batch in batches
            for index in batch["id"].to_pylist()
        ]
        with file_system.open_input_file(path) as input_file:
            rows = (
                (byte_range.start, *row)
                for byte_range in task_ranges
                for row in scan(input_file, byte_range)
            )
            while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
                yield pa.record_batch(
                    [list(column) for column in zip(*batch_rows)], schema=arrow_schema
                )

    return spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
        scan_ranges, schema
    )
