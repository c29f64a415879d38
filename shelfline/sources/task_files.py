"""Whole-file reads and writes inside Spark tasks, using PyArrow file systems."""

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 << 20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a URI in the format of ``Location.qualified``."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def with_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each listed file's ``content``, or null if the file is missing or access is denied.

    Any other error may be transient, so it fails the task and lets Spark retry.
    """
    filesystem_cache = {}

    def read_file(folder: str, name: str) -> bytes | None:
        if folder not in filesystem_cache:
            filesystem_cache[folder] = resolve_file_system(folder)
        filesystem, path = filesystem_cache[folder]
        try:
            with filesystem.open_input_stream(
                f"{path}/{name}", compression=None
            ) as file:
                return file.readall()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in batches:
        contents, buffered_bytes = [], 0
        locations = zip(batch["folder"].to_pylist(), batch["file_name"].to_pylist())
        for files_read, location in enumerate(locations, 1):
            contents.append(read_file(*location))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                chunk = batch[files_read - len(contents) : files_read]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to a temp file in ``folder``, then rename it to ``file_name``."""
    for batch in batches:
        for folder, name, content in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            filesystem, path = resolve_file_system(folder)
            temp_path = f"{path}/{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(content)
            filesystem.move(temp_path, f"{path}/{name}")
    yield from ()
