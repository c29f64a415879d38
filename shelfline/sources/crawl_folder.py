"""Read and write the crawler output folder as rows of ``(file_name, modified_at, content)``.

Jobs that need every file read them in one step. Jobs that need a subset list the files, filter the
listing with a join, and open only the remaining files. All executors need access to the folder.
"""

import json
from collections.abc import Sequence
from datetime import date
from math import ceil
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamReader

from shelfline.functions.text import as_column
from shelfline.operators.counting import observe_counts
from shelfline.sources import task_files
from shelfline.sources.crawl_source import (
    OPEN_COST_BYTES,
    TASK_BYTES,
    CrawlFolderSource,
    glob_to_regex,
)
from shelfline.sources.scratch import materialize
from shelfline.sources.storage import Location

# Output of a completed crawl of one site: <site>_<day>_<time>.json
SITE_FILES_GLOB = "*_*_*.json"
JSON_FILES_GLOB = "*.json"
ALL_FILES_GLOB = "*"

_FILE_COLUMNS = ("file_name", "modified_at", "string(content) AS content")
_REGISTERED_SESSIONS = WeakSet()


def name_matches(file_name: Column | str, pattern: str) -> Column:
    """Return whether a file name matches a glob pattern, where ``*`` matches any text."""
    return as_column(file_name).rlike(rf"^{glob_to_regex(pattern)}\z")


def read_crawl_files(
    spark: SparkSession, folders: Sequence[str], pattern: str
) -> DataFrame:
    """Read the files matching the pattern, scaling the number of tasks with their size.

    A file that cannot be opened has null content.
    """
    return _load_crawl_files(spark, spark.read, folders, pattern, contents=True)


def list_crawl_files(
    spark: SparkSession,
    folders: Sequence[str],
    pattern: str,
    first_day: date = date.min,
) -> DataFrame:
    """List the folder, name, modification time and size of matching files without opening them."""
    return _load_crawl_files(
        spark,
        spark.read.option("firstDay", first_day),
        folders,
        pattern,
        contents=False,
    )


def stream_crawl_files(
    spark: SparkSession, folder: str, pattern: str, contents: bool, **options
) -> DataFrame:
    """Stream new files, or only their metadata. Options are passed to the data source."""
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return _load_crawl_files(
        spark, spark.readStream.options(**reader_options), [folder], pattern, contents
    )


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Read the files in a file listing, with the same output as :func:`read_crawl_files`."""
    observed, metrics = observe_counts(listing, sum_of="size")
    materialized = materialize(observed)
    num_files = metrics.get["rows"]
    total_bytes = metrics.get["size"]
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil((total_bytes + num_files * OPEN_COST_BYTES) / TASK_BYTES),
        min(num_files, parallelism),
        1,
    )
    schema = f"{materialized.schema.toDDL()}, content binary"
    files = materialized.repartition(num_partitions).mapInArrow(
        task_files.with_contents, schema
    )
    return files.selectExpr(*_FILE_COLUMNS)


def write_crawl_files(files: DataFrame, folder: Location) -> None:
    """Write each row's ``content`` to its ``file_name`` in a new folder."""
    folder.make_folder()
    files_to_write = files.select(
        lit(str(folder.qualified())), "file_name", expr("binary(content)")
    )
    files_to_write.mapInArrow(task_files.write_files, "nothing int").collect()


def _load_crawl_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folders: Sequence[str],
    pattern: str,
    contents: bool,
) -> DataFrame:
    locations = [Location(spark, folder).qualified() for folder in folders]
    if missing := [str(location) for location in locations if not location.exists()]:
        raise FileNotFoundError(f"no crawl folder {missing[0]}")
    if spark not in _REGISTERED_SESSIONS:
        spark.dataSource.register(CrawlFolderSource)
        _REGISTERED_SESSIONS.add(spark)
    files = reader.format(CrawlFolderSource.name()).load(
        folders=json.dumps([str(location) for location in locations]),
        pattern=pattern,
        contents=contents,
        taskBytes=TASK_BYTES,
        minTasks=spark.sparkContext.defaultParallelism if contents else 1,
    )
    files_ntz = files.withColumn(
        "modified_at", col("modified_at").cast("timestamp_ntz")
    )
    return files_ntz.selectExpr(*_FILE_COLUMNS) if contents else files_ntz
