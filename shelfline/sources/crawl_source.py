"""The ``crawl_folder`` Spark data source: one row per file, for batch and streaming reads.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, fail on
names with a colon, and truncate timestamps to milliseconds. This source reads every file in a
folder or in its date subfolders, such as ``2025-11-21``; the date is then part of ``file_name``.

====================  ==========================================================================
``path``              The input folder. Use ``folders``, a JSON list, to read several.
``pattern``           File name glob; ``*`` matches any text.
``firstDay``          Subfolders for earlier dates are pruned without being listed.
``contents``          ``false`` returns only metadata; batch reads then list each day in a task.
``taskBytes``         Target bytes per task; ``minTasks`` sets the parallelism for small inputs.
``settleSeconds``     Streaming: maximum delay between a file arriving and becoming visible.
``maxFilesPerBatch``  Streaming: micro-batch size limit. If set, a restart must pass ``after``.
``after``             Streaming: the last offset, used to avoid listing days already processed.
``listOnce``          Streaming: read only the files that exist at startup.
====================  ==========================================================================

A streaming offset represents a set of files: all that arrived up to the ``settled`` watermark, plus
the ``recent`` ones listed by name. Its size therefore depends on the arrival rate rather than the
folder size, and a micro-batch is the difference of two such sets. A modified file is read again.
"""

import heapq
import json
import os
import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from shelfline.sources.task_files import resolve_file_system, with_contents

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target bytes per task, and the estimated cost of opening a file, in bytes.
TASK_BYTES = 64 << 20
OPEN_COST_BYTES = 16 << 10

SETTLE_SECONDS = 3600

# How long to poll a date subfolder when directories have no timestamps, as on object stores.
MAX_LATENESS_DAYS = 21

_DAY_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")
_MICROS_PER_SECOND = 1_000_000
_INITIAL_OFFSET = {"settled": -(1 << 62), "recent": []}
_LISTING_BATCH_ROWS = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


class FileEntry(NamedTuple):
    """Metadata for a listed file. Timestamps are in microseconds."""

    arrived_at: int
    modified_at: int
    file_name: str
    folder: str
    size: int

    def entry(self) -> str:
        """Return the key that identifies this file in a streaming offset."""
        return f"{self.arrived_at} {self.file_name}"


class CrawlFolderSource(DataSource):
    """Register with ``spark.dataSource.register``. See the module docstring for options."""

    @classmethod
    def name(cls) -> str:
        return "crawl_folder"

    def schema(self) -> str:
        listing_ddl = (
            "folder string, file_name string, modified_at timestamp, size bigint"
        )
        return (
            f"{listing_ddl}, content binary"
            if _BaseFolderReader(self.options).has_contents
            else listing_ddl
        )

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FolderStreamReader(self.options)


class _BaseFolderReader:
    """Shared reader logic. A partition holds listed files and date subfolders for its task to list."""

    def __init__(self, options: Mapping[str, str]):
        self.folders = (
            [options["path"]] if "path" in options else json.loads(options["folders"])
        )
        self.names = re.compile(glob_to_regex(options.get("pattern", "*")))
        self.first_day = options.get("firstDay", "")
        self.has_contents = options.get("contents", "true") == "true"
        self.task_bytes = int(options.get("taskBytes", TASK_BYTES))
        self.min_tasks = int(options.get("minTasks", 1))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, days = partition.value
        files = [
            *files,
            *(file for folder, day in days for file in self._list(folder, day)[0]),
        ]
        chunks = (
            files[i : i + _LISTING_BATCH_ROWS]
            for i in range(0, len(files), _LISTING_BATCH_ROWS)
        )
        batches = (
            pa.RecordBatch.from_pylist([f._asdict() for f in chunk], _LISTING_SCHEMA)
            for chunk in chunks
        )
        return with_contents(batches) if self.has_contents else batches

    def _list(
        self, folder: str, day: str = ""
    ) -> tuple[list[FileEntry], dict[str, int | None]]:
        """List the matching files in a folder or date subfolder, and each day's last change time."""
        system, path = resolve_file_system(folder)
        files, days = [], {}
        for info in system.get_file_info(fs.FileSelector(f"{path}/{day}".rstrip("/"))):
            name = info.base_name
            if (
                not info.is_file
                and _DAY_PATTERN.fullmatch(name)
                and name >= self.first_day
            ):
                days[name] = _arrival(system, info)
            elif info.is_file and self.names.fullmatch(name):
                timestamps = _arrival(system, info), info.mtime_ns // 1000
                files.append(
                    FileEntry(
                        *timestamps, f"{day}/{name}".lstrip("/"), folder, info.size
                    )
                )
        return files, days

    def _dealt(self, files: Sequence[FileEntry]) -> list[InputPartition]:
        """Bin-pack files into partitions, assigning the largest first to the least-loaded task."""
        costs = [
            (OPEN_COST_BYTES + file.size * self.has_contents, file) for file in files
        ]
        required_tasks = ceil(sum(cost for cost, _ in costs) / self.task_bytes)
        task_heap = [
            (0, i, [])
            for i in range(max(required_tasks, min(len(files), self.min_tasks), 1))
        ]
        for cost, file in sorted(costs, reverse=True):
            task_cost, task_index, task_files = task_heap[0]
            task_files.append(file)
            heapq.heapreplace(task_heap, (task_cost + cost, task_index, task_files))
        return [InputPartition((task_files, [])) for _, _, task_files in task_heap]


class FolderReader(_BaseFolderReader, DataSourceReader):
    """Batch reader for all existing files that match the options."""

    def partitions(self) -> list[InputPartition]:
        files, days = [], []
        for folder in self.folders:
            top_level_files, folder_days = self._list(folder)
            files += top_level_files
            days += [(folder, day) for day in folder_days]
        if self.has_contents:
            return self._dealt(
                [*files, *(file for day in days for file in self._list(*day)[0])]
            )
        return [*self._dealt(files), *(InputPartition(([], [day])) for day in days)]


class FolderStreamReader(_BaseFolderReader, DataSourceStreamReader):
    """Streaming reader for new files, which may arrive out of name or modification time order."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.settling = int(
            float(options.get("settleSeconds", SETTLE_SECONDS)) * _MICROS_PER_SECOND
        )
        self.limit = int(options.get("maxFilesPerBatch", sys.maxsize))
        self.lists_once = options.get("listOnce") == "true"
        self.position = (
            json.loads(options["after"]) if "after" in options else _INITIAL_OFFSET
        )
        self.listing, self.listed_from = [], sys.maxsize

    def initialOffset(self) -> dict:
        return _INITIAL_OFFSET

    def latestOffset(self) -> dict:
        prev_watermark = self.position["settled"]
        is_seen = _build_offset_predicate(self.position)
        files = self._arrivals(prev_watermark, afresh=not self.lists_once)
        if not (new_files := sorted(file for file in files if not is_seen(file))):
            return self.position
        # The watermark follows the storage clock, but future-dated files must not advance it.
        now = time.time_ns() // 1000
        deferred = set(new_files[self.limit :])
        latest_arrival = max(
            (f.arrived_at for f in files if f.arrived_at <= now), default=prev_watermark
        )
        watermark = max(
            prev_watermark,
            min(
                [latest_arrival - self.settling, *(f.arrived_at - 1 for f in deferred)]
            ),
        )
        recent = sorted(
            f.entry() for f in files if f.arrived_at > watermark and f not in deferred
        )
        self.position = {"settled": watermark, "recent": recent}
        return self.position

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        in_start_offset = _build_offset_predicate(start)
        in_end_offset = _build_offset_predicate(end)
        files = self._arrivals(start["settled"], afresh=False)
        return self._dealt(
            [
                file
                for file in files
                if in_end_offset(file) and not in_start_offset(file)
            ]
        )

    def _arrivals(self, after: int, afresh: bool) -> list[FileEntry]:
        """Return a superset of the files that arrived after ``after``, pruning days closed by then."""
        if afresh or after < self.listed_from:
            self.listing, self.listed_from = [], after
            for folder in self.folders:
                top_level_files, days = self._list(folder)
                self.listing += [
                    file for file in top_level_files if file.arrived_at > after
                ]
                for day, changed_at in days.items():
                    if (cutoff := self._last_arrival(day, changed_at)) > after:
                        for file in self._list(folder, day)[0]:
                            self.listing.append(
                                file._replace(arrived_at=min(file.arrived_at, cutoff))
                            )
        return self.listing

    def _last_arrival(self, day: str, changed_at: int | None) -> int:
        if changed_at is not None:
            return changed_at + self.settling
        midnight = datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp()
        return int(midnight + MAX_LATENESS_DAYS * 86_400) * _MICROS_PER_SECOND


def glob_to_regex(pattern: str) -> str:
    """Convert a glob whose only wildcard is ``*`` to a regex valid in both Python and Java."""
    return "(?s)" + ".*".join(map(re.escape, pattern.split("*")))


def _build_offset_predicate(offset: dict) -> Callable[[FileEntry], bool]:
    recent = set(offset["recent"])
    return lambda file: file.arrived_at <= offset["settled"] or file.entry() in recent


def _arrival(system: fs.FileSystem, info: fs.FileInfo) -> int | None:
    """Return the arrival time: ctime on mounted disks, where a move preserves mtime; else mtime."""
    if isinstance(system, fs.LocalFileSystem):
        with suppress(FileNotFoundError):
            return os.stat(info.path).st_ctime_ns // 1000
    return None if info.mtime_ns is None else info.mtime_ns // 1000
