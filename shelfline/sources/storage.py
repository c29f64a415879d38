"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on local disk, HDFS or an object store. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def qualified(self) -> "Location":
        """Return this location as a fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self, holding: str | None = None) -> list[str]:
        """List sorted entry names, or only the subfolders that contain the file ``holding``."""
        fs, pattern = (self / (f"*/{holding}" if holding else "*"))._resolve()
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(pattern)
        )
        # Concatenate in the JVM: one Py4J call per name is far slower for large listings.
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        depth = 2 if holding else 1
        return sorted(path.split("/")[-depth] for path in listing.split("\0") if path)

    def data_names(self) -> list[str]:
        """List sorted entry names, excluding the hidden and metadata files that Spark ignores."""
        return [name for name in self.names() if "=" in name or name[0] not in "_."]

    def any_of(self, subpaths: Iterable[str], patterns: Iterable[str] = ()) -> str:
        """Combine literal subpaths and patterns into one glob, for APIs that take a single path."""
        root, *escaped = (
            re.sub(r"([\\*?\[\]{},])", r"\\\1", path) for path in (self.path, *subpaths)
        )
        return f"{root}/{{{','.join([*escaped, *patterns])}}}"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified_at(self) -> int:
        """Return this file's modification time in epoch milliseconds."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        fs, path = self._resolve()
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(fs.getConf(), path).getBlocks().size()

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_session_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion at session end."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def write_text(self, text: str) -> None:
        """Write text to this file, which must not already exist."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, text: str) -> None:
        """Write to a hidden temp file and rename it, so streams never read a partial file."""
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        fs, path = self._resolve()
        if fs.exists(path) or not fs.rename(temp_file._resolve()[1], path):
            raise FileExistsError(self.path)

    def read_text(self) -> str:
        """Read the entire file into a string. Intended for small files."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def list_input_files(df: DataFrame, max_files: int) -> list[Location] | None:
    """Return a DataFrame's input files, or ``None`` if there are more than ``max_files``."""
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return None
    return [Location(df.sparkSession, unquote(uri)) for uri in uris]
