"""Read and write the warehouse's Parquet tables by name."""

import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfline.functions.dates import to_local_date
from shelfline.schema import (
    DAY_PARTITIONED_TABLES,
    LAYOUT_COLUMNS,
    STAGING_TABLE,
    TABLE_SCHEMAS,
    VERSIONED_TABLES,
)
from shelfline.session import MANY_FILES_SETTINGS, default_settings
from shelfline.sources.loads import APPEND, FULL, PARTIAL, OutputFolder
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.storage import Location

logger = logging.getLogger(__name__)

_DAY_PARTITION_PREFIX = "crawl_day="
_NULL_DAY_PARTITION = f"{_DAY_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Copy-on-write tables that are initially read from ``data_dir`` and written to ``out_dir``.

    ``data_dir`` is read-only and holds ``<table>.parquet`` files or folders, or the output of
    earlier jobs. The two may be the same folder. If they differ, the first write to a table copies
    all of it to ``out_dir``, after which it no longer depends on ``data_dir``. Without ``out_dir``,
    writes go to session-scoped scratch storage, which makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, out_dir: str | None = None
    ):
        self.spark = spark
        self.out_dir = (
            Location(spark, out_dir) if out_dir else create_scratch_folder(spark)
        )
        self.data_dir = Location(spark, data_dir) if data_dir else self.out_dir

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Create a warehouse that reads from and writes to the same folder."""
        return cls(spark, folder, folder)

    def output(self, name: str) -> OutputFolder:
        """Return the output folder for a table or export."""
        return OutputFolder(self.out_dir / name)

    def exists(self, name: str) -> bool:
        """Return whether the table exists in ``out_dir`` or ``data_dir``."""
        return self.owns(name) or _table_exists(self.data_dir, name)

    def owns(self, name: str) -> bool:
        """Return whether the table exists in ``out_dir``."""
        return _table_exists(self.out_dir, name)

    def home(self, name: str) -> Location:
        """Return ``out_dir`` if it contains the table, otherwise ``data_dir``."""
        return self.out_dir if self.owns(name) else self.data_dir

    def paths(self, name: str) -> list[str]:
        """Return the files and folders that make up the table's current snapshot, oldest first."""
        root = self.home(name)
        output = OutputFolder(root / name)
        base_path = root / f"{name}.parquet"
        is_partitioned = name in (
            *VERSIONED_TABLES,
            *DAY_PARTITIONED_TABLES,
            STAGING_TABLE,
        )
        load_paths = (
            output.current_partitions() if is_partitioned else output.current_paths()
        )
        if base_path.exists() and all(
            load.kind != FULL for load in output.current_loads()
        ):
            return [str(base_path), *load_paths]
        return load_paths

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a table with its declared schema, or with its stored schema if none is declared."""
        return self._read(name, TABLE_SCHEMAS.get(name), missing_ok)

    def read_as_stored(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a table with the merged schema of its loads, filling missing columns with null."""
        return self._read(name, None, missing_ok)

    def read_by_day(self, name: str) -> DataFrame:
        """Read a table of observations with a ``crawl_day`` column.

        Filters and joins on that column benefit from partition pruning. Loads that are not
        partitioned by day return the same rows but require a full scan.
        """
        if not (paths := self.paths(name)) and not self.exists(name):
            raise FileNotFoundError(f"no table {name} in {self.data_dir}")
        unpartitioned_df = read_paths(
            self.spark,
            TABLE_SCHEMAS[name],
            [p for p in paths if not _is_day_partition(p)],
        )
        df = unpartitioned_df.withColumn("crawl_day", to_local_date("crawled_at"))
        if day_paths := list(filter(_is_day_partition, paths)):
            return self._read_days(
                name, f"{TABLE_SCHEMAS[name]}, crawl_day date", day_paths
            ).union(df)
        return df

    def is_by_day(self, name: str) -> bool:
        """Return whether any part of the table is partitioned by ``crawl_day``."""
        return any(map(_is_day_partition, self.paths(name)))

    def replace_by_day(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`replace`, but partition by the date of ``crawled_at``. Costs one shuffle."""
        with self.output(name).new_load(FULL) as folder:
            _write_partitioned_by_day(
                df.withColumn("crawl_day", to_local_date("crawled_at")), folder
            )
            if not folder.data_names():
                # Write an empty file so readers can infer the schema and streams see the truncation.
                create_empty_table(self.spark, df.schema).write.parquet(
                    str(folder / _NULL_DAY_PARTITION)
                )
        return self.spark.read.schema(df.schema).parquet(str(folder)).drop("crawl_day")

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table and return the written rows, read back from storage."""
        return self._write(name, df, FULL, tag)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows atomically and return them, read back from storage."""
        self.take_over(name)
        return self._write(name, df, APPEND, tag)

    def replace_days(
        self, name: str, df: DataFrame, emptied: Sequence[date] = ()
    ) -> None:
        """Overwrite the day partitions present in ``df`` and clear those in ``emptied``.

        The table must be one of the ``DAY_PARTITIONED_TABLES``.
        """
        self.take_over(name)
        with self.output(name).new_load(PARTIAL) as folder:
            _write_partitioned_by_day(df, folder)
            for day in emptied:
                (folder / f"{_DAY_PARTITION_PREFIX}{day}").make_folder()

    def take_over(self, name: str) -> None:
        """Copy a table to ``out_dir`` if it exists only in ``data_dir``."""
        if not self.owns(name) and self.exists(name):
            self.replace(name, self.read_as_stored(name))

    def report(self, name: str, **metrics) -> None:
        """Log a job's summary metrics and save them as a JSON file under ``reports``."""
        payload = json.dumps(metrics, ensure_ascii=False, default=str)
        logger.info("%s: %s", name, payload)
        (self._reports(name) / f"{datetime.now():%Y%m%d_%H%M%S_%f}.json").write_text(
            payload + "\n"
        )

    def last_report(self, name: str) -> dict:
        """Return the metrics from a job's latest report."""
        folder = self._reports(name)
        return json.loads((folder / folder.names()[-1]).read_text())

    def _reports(self, name: str) -> Location:
        return self.out_dir / "reports" / name

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None) -> DataFrame:
        with self.output(name).new_load(kind, tag) as folder:
            if name in DAY_PARTITIONED_TABLES:
                _write_partitioned_by_day(df, folder)
            else:
                df.write.parquet(str(folder))
        return self.spark.read.schema(df.schema).parquet(str(folder))

    def _read(
        self, name: str, schema: StructType | str | None, missing_ok: bool
    ) -> DataFrame:
        if not (paths := self.paths(name)):
            if not (missing_ok or self.exists(name)):
                raise FileNotFoundError(f"no table {name} in {self.data_dir}")
            return create_empty_table(self.spark, TABLE_SCHEMAS[name])
        if name not in DAY_PARTITIONED_TABLES:
            return read_paths(
                self.spark, schema or self._merged_schema(name, paths), paths
            )
        return self._read_days(name, TABLE_SCHEMAS[name], paths)

    def _read_days(self, name: str, schema: str, paths: Sequence[str]) -> DataFrame:
        # Without these options, partition discovery rejects partitions under different folders.
        options = {
            "basePath": str(self.home(name) / name),
            "ignoreInvalidPartitionPaths": True,
        }
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df.select(StructType.fromDDL(schema).names)

    def _merged_schema(self, name: str, paths: Sequence[str]) -> StructType:
        """Merge the schemas of all loads, sampling one file each since a load has one schema."""
        sample_by_load = {}
        for path in paths:
            location = Location(self.spark, path)
            load_path = path.rpartition("/")[0] if "=" in location.name else path
            if path.endswith(".parquet"):
                sample_by_load[load_path] = path
            elif load_path not in sample_by_load and (
                file_names := location.data_names()
            ):
                sample_by_load[load_path] = str(location / file_names[0])
        reader = self.spark.read.option("mergeSchema", len(sample_by_load) > 1)
        internal_columns = LAYOUT_COLUMNS if name in VERSIONED_TABLES else ()
        return reader.parquet(*sample_by_load.values()).drop(*internal_columns).schema


def read_paths(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet paths in a single scan, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_table(spark, schema)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``, for read-only queries."""
    return Warehouse.of(spark, data_dir).read(name)


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    null_row = lit(None).cast(row_type).alias("row")
    return spark.range(1).select(null_row).select("row.*").filter("false")


def _table_exists(folder: Location, name: str) -> bool:
    return (folder / f"{name}.parquet").exists() or bool(
        OutputFolder(folder / name).complete_loads()
    )


def _is_day_partition(path: str) -> bool:
    return path.rpartition("/")[2].startswith(_DAY_PARTITION_PREFIX)


def _write_partitioned_by_day(df: DataFrame, folder: Location) -> None:
    # Rebalancing keeps the file count per day low while splitting skewed days across tasks.
    with default_settings(df.sparkSession, MANY_FILES_SETTINGS):
        df.hint("rebalance", "crawl_day").write.partitionBy("crawl_day").parquet(
            str(folder)
        )
