"""Atomic writes on plain files.

Every write goes to a new numbered folder, which is committed by adding a marker file::

    price_history/00000001-full/_COMPLETE       replaces all earlier loads
    price_history/00000002-append/_COMPLETE     appends rows
    price_history/00000003-partial/_COMPLETE    replaces only the partitions it contains
    price_history/00000004-full/                uncommitted, so readers ignore it

These correspond to Spark's overwrite, append and dynamic partition overwrite, except that nothing
is deleted. A job can therefore read the table it is overwriting, and a failed job leaves the table
unchanged. Concurrent writers to the same output are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from shelfline.sources.storage import Location

FULL = "full"
APPEND = "append"
PARTIAL = "partial"

_COMMIT_MARKER = "_COMPLETE"
_LOAD_FOLDER_PATTERN = re.compile(rf"(\d{{8}})-({FULL}|{APPEND}|{PARTIAL})(?:-(.+))?")


class Load(NamedTuple):
    """A single write. ``tag`` is an optional label set by the writer."""

    number: int
    kind: str
    tag: str | None
    folder: Location


class OutputFolder:
    """The root folder of a table or export, and the loads it contains.

    A writer may store sidecar metadata in ``notes`` under the load's name. It is valid only once
    the load is committed.
    """

    def __init__(self, root: Location):
        self.root = root
        self.notes = Location(root.spark, f"{root}_notes")

    def complete_loads(self) -> list[Load]:
        """Return all committed loads, including superseded ones, oldest first."""
        return self._loads(self.root.names(holding=_COMMIT_MARKER))

    def current_loads(self) -> list[Load]:
        """Return the committed loads that make up the current snapshot, oldest first."""
        loads = self.complete_loads()
        return loads[
            max((i for i, load in enumerate(loads) if load.kind == FULL), default=0) :
        ]

    def abandoned_loads(self) -> list[Load]:
        """Return the uncommitted loads that will never finish because a later load has committed."""
        committed_numbers = {load.number for load in self.complete_loads()}
        uncommitted = (
            load
            for load in self._loads(self.root.names())
            if load.number not in committed_numbers
        )
        return [
            load
            for load in uncommitted
            if load.number < max(committed_numbers, default=0)
        ]

    def current_paths(self) -> list[str]:
        """Return the folder paths of :meth:`current_loads`."""
        return [str(load.folder) for load in self.current_loads()]

    def current_partitions(self) -> list[str]:
        """Return the paths of unpartitioned loads and of partitions no later load has overwritten."""
        folders = []
        for load in self.current_loads():
            names = load.folder.data_names()
            partition_names = {name for name in names if "=" in name}
            if load.kind == PARTIAL:
                folders = [
                    folder for folder in folders if folder.name not in partition_names
                ]
            if names:
                folders += [load.folder / name for name in sorted(partition_names)] or [
                    load.folder
                ]
        return [str(folder) for folder in folders]

    def newest_tagged_load(self) -> Load | None:
        """Return the latest committed load that has a tag, if any."""
        return next(
            (load for load in reversed(self.complete_loads()) if load.tag), None
        )

    @contextmanager
    def new_load(self, kind: str = FULL, tag: str | None = None) -> Iterator[Location]:
        """Yield a new load folder to write to, and commit it if the block exits without error."""
        existing_loads = self._loads(self.root.names() + self.notes.names())
        number = max((load.number for load in existing_loads), default=0) + 1
        folder = self.root / "-".join(filter(None, (f"{number:08d}", kind, tag)))
        yield folder
        (folder / _COMMIT_MARKER).write_text("")

    def _loads(self, names: list[str]) -> list[Load]:
        matches = filter(None, map(_LOAD_FOLDER_PATTERN.fullmatch, names))
        return [Load(int(m[1]), m[2], m[3], self.root / m[0]) for m in matches]
