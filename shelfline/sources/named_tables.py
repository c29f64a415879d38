"""Session catalog tables, used for SQL access by name and for bucketing.

All are external tables over plain Parquet folders, so dropping a table never deletes its files.
They work with the in-memory catalog and do not require a metastore.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.functions.text import quoted
from shelfline.sources.loads import OutputFolder
from shelfline.sources.storage import Location

# The DDL is stored next to the data files so that the table can be registered in another catalog.
DEFINITION_FILE = "_CREATE.sql"


class BucketSpec(NamedTuple):
    """Rows are hashed by ``key`` into ``count`` buckets, and each file is sorted by ``order``."""

    key: str
    count: int
    order: str


class CatalogTables:
    """Manages the tables of a database (the current one by default), stored under ``root``."""

    def __init__(self, root: Location, database: str | None = None):
        self.spark, self.root = root.spark, root
        self.database = database or self.spark.catalog.currentDatabase()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")

    def read(self, name: str) -> DataFrame:
        """Read the table currently registered under this name."""
        return self.spark.table(self._qualified(name))

    def replace(
        self, name: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Write to a temporary table in a new folder, then swap it in under the given name."""
        with _temp_table_name(self.spark, self.database) as temp_table:
            with OutputFolder(self.root / name).new_load() as folder:
                _save_as_table(df, temp_table, folder, bucket_spec)
            self._release(name)
            self.spark.sql(
                f"ALTER TABLE {temp_table} RENAME TO {self._qualified(name)}"
            )
        ddl = self.spark.sql(f"SHOW CREATE TABLE {self._qualified(name)}").first()[0]
        (folder / DEFINITION_FILE).write_text(ddl)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and preserving the table's bucketing."""
        aligned_df = df.select(*map(quoted, self.read(name).columns))
        aligned_df.write.insertInto(self._qualified(name))

    def _release(self, name: str) -> None:
        """Drop the table or view. Managed tables are renamed, as dropping would delete their files."""
        catalog = self.spark.catalog
        table = self._qualified(name)
        if self.database == catalog.currentDatabase():
            catalog.dropTempView(name)
        if not catalog.tableExists(table):
            return
        table_type = catalog.getTable(table).tableType
        if table_type == "MANAGED":
            backup_table = self._qualified(f"{name}_until_{time.time_ns()}")
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
        else:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}"
            )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


def write_bucketed(
    df: DataFrame,
    folder: Location,
    bucket_spec: BucketSpec,
    partition_columns: Sequence[str] = (),
) -> None:
    """Write bucketed files to a new folder via a temporary table; Spark only buckets catalog tables."""
    with _temp_table_name(df.sparkSession) as table:
        _save_as_table(df, table, folder, bucket_spec, partition_columns)


def read_bucketed(
    spark: SparkSession, schema: StructType, path_glob: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Read :func:`write_bucketed` output so joins and aggregations on the bucket key avoid a shuffle."""
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_spec.key}) INTO {bucket_spec.count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table).to(schema)


@contextmanager
def _temp_table_name(spark: SparkSession, database: str | None = None) -> Iterator[str]:
    table = f"{quoted(database or spark.catalog.currentDatabase())}.shelfline_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _save_as_table(
    df: DataFrame,
    table: str,
    folder: Location,
    bucket_spec: BucketSpec | None,
    partition_columns: Sequence[str] = (),
) -> None:
    writer = df.write.format("parquet").option("path", str(folder.qualified()))
    if bucket_spec:
        writer = writer.bucketBy(bucket_spec.count, bucket_spec.key).sortBy(
            bucket_spec.order
        )
    writer.partitionBy(*partition_columns).saveAsTable(table)
