"""Streaming sources for warehouse tables and folders of crawl files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfline.schema import TABLE_SCHEMAS
from shelfline.sources.crawl_folder import SITE_FILES_GLOB, stream_crawl_files
from shelfline.sources.loads import APPEND, FULL, OutputFolder
from shelfline.sources.storage import Location
from shelfline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TableStreamSource:
    """Streams ``<name>.parquet`` and its appended loads using Spark's file source."""

    folder: Location
    name: str
    files_per_batch: int | None = None
    every: str | None = None
    missing_ok: bool = False

    def rows(self) -> DataFrame:
        """Read the table as a stream. If ``every`` is set, future append loads are included."""
        warehouse = Warehouse.of(self.folder.spark, str(self.folder))
        if not (warehouse.exists(self.name) or self.missing_ok):
            raise FileNotFoundError(f"no table {self.name} in {self.folder}")
        current_paths = [
            path.removeprefix(f"{self.folder}/") for path in warehouse.paths(self.name)
        ]
        last_number = max(
            (load.number for load in self._output().complete_loads()), default=0
        )
        future_globs = [
            f"{self.name}/{glob}-{APPEND}*"
            for glob in _build_globs_above(last_number)
            if self.every
        ]
        pattern = self.folder.any_of(
            current_paths or [f"{self.name}.parquet"], future_globs
        )
        return create_stream_reader(
            self.folder.spark, self.name, self.files_per_batch
        ).parquet(pattern)

    def generation(self) -> int:
        """Return the number of the latest load that invalidates previously streamed rows.

        This is either a full overwrite or an append abandoned after its files became visible.
        """
        output = self._output()
        full_loads = [load for load in output.current_loads() if load.kind == FULL]
        abandoned_appends = [
            load for load in output.abandoned_loads() if load.kind == APPEND
        ]
        abandoned_with_data = [
            load for load in abandoned_appends if load.folder.data_names()
        ]
        return max(
            (load.number for load in full_loads + abandoned_with_data), default=0
        )

    def _output(self) -> OutputFolder:
        return OutputFolder(self.folder / self.name)


@dataclass(frozen=True)
class FolderStreamSource:
    """Streams the crawl files in a folder, or only their metadata if ``contents`` is false."""

    folder: Location
    checkpoint: Location
    contents: bool
    files_per_batch: int | None = None
    every: str | None = None

    def rows(self) -> DataFrame:
        """Read the files as a stream. Without ``every``, only existing files are included."""
        return stream_crawl_files(
            self.folder.spark,
            str(self.folder),
            SITE_FILES_GLOB,
            self.contents,
            maxFilesPerBatch=self.files_per_batch,
            listOnce=not self.every,
            after=self._last_offset(),
        )

    def generation(self) -> int:
        """Return 0, since files that have arrived are never invalidated."""
        return 0

    def _last_offset(self) -> str | None:
        """Read the last offset from the checkpoint.

        On restart, Spark asks a Python source for a new offset without passing the previous one.
        """
        offset_log = self.checkpoint / "offsets"
        batch_ids = [name for name in offset_log.names() if name.isdigit()]
        return (
            (offset_log / max(batch_ids, key=int)).read_text().splitlines()[-1]
            if batch_ids
            else None
        )


def create_stream_reader(
    spark: SparkSession, table: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for table files of any age; ``maxFileAge`` defaults to one week."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.options(**options).schema(TABLE_SCHEMAS[table])


def _build_globs_above(number: int) -> list[str]:
    """Return globs that together match all eight-digit numbers greater than ``number``."""
    digits = f"{number:08d}"
    lower_bounds = (
        (index, int(digit) + 1) for index, digit in enumerate(digits) if digit != "9"
    )
    return [
        f"{digits[:index]}[{digit}-9]{'?' * (7 - index)}"
        for index, digit in lower_bounds
    ]
