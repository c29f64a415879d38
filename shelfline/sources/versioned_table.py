"""Storage layout for the dimension and mart, where load cost scales with changes, not table size.

Open rows are bucketed by key, with one partition per bucket. Batches join against them without
shuffling the stored rows, and only modified buckets are rewritten. Closed rows are partitioned by
the month in which they were closed, and regular loads never touch them::

    dim_product/00000001-full/_part=closed-2025-03-00000001/
    dim_product/00000001-full/_part=open-5-of-64/
    dim_product/00000002-partial/_part=open-5-of-64/

Each file is sorted by last-change date, taken from the later of a row's two timestamps. Recently
crawled or closed rows are therefore clustered at the end, and Parquet statistics prune the other
row groups. The column is a date because Spark does not push down ``TIMESTAMP_NTZ`` filters.
"""

import re
from collections import Counter
from collections.abc import Collection
from math import ceil
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
)

from shelfline.functions.dates import to_local_date, timestamp_ntz_literal
from shelfline.functions.text import quoted, strip
from shelfline.operators.counting import observe_counts
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.schemas import union_sources
from shelfline.schema import (
    BUCKET_KEY,
    LAST_CHANGE,
    LAYOUT_COLUMNS,
    PARTITION,
    TABLE_SCHEMAS,
    VERSIONED_TABLES,
)
from shelfline.sources.loads import APPEND, FULL, PARTIAL
from shelfline.sources.named_tables import BucketSpec, read_bucketed, write_bucketed
from shelfline.sources.scratch import materialize
from shelfline.sources.storage import Location
from shelfline.sources.warehouse import Warehouse, read_paths

MIN_BUCKETS_SETTING = "spark.shelfline.minBucketsPerTable"
BUCKET_BYTES = 256 << 20

# Once buckets reach this multiple of their target size, the next write rebuckets the table.
_REBUCKET_FACTOR = 4

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000

_OPEN_PARTITION_PATTERN = re.compile(r"open-\d+-of-(\d+)")


class UpdateResult(NamedTuple):
    """Row counts for an update; ``changes`` holds each input ID with a ``was_stored`` flag."""

    changes: DataFrame
    inserted: int
    updated: int
    removed: int


def compute_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the bucket count for ``size`` bytes; by default, at least one bucket per core."""
    min_buckets = int(
        spark.conf.get(MIN_BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
    )
    return min(max(min_buckets, ceil(size / BUCKET_BYTES)), _MAX_BUCKETS)


def read_recent_rows(warehouse: Warehouse, name: str, since: str | None) -> DataFrame:
    """Read a table, skipping rows whose stored last-change date precedes the date of ``since``."""
    if since is None or not (paths := warehouse.paths(name)):
        return warehouse.read(name)
    df = read_paths(
        warehouse.spark, f"{TABLE_SCHEMAS[name]}, {LAST_CHANGE} date", paths
    )
    may_be_recent = isnull(LAST_CHANGE) | (
        col(LAST_CHANGE) >= to_local_date(timestamp_ntz_literal(since))
    )
    return df.filter(may_be_recent).drop(LAST_CHANGE)


class VersionedTable:
    """A snapshot of one of the ``VERSIONED_TABLES``, valid for a single write.

    That write rewrites the table in full if it is not yet in this layout or not in ``out_dir``.
    Pass ``df`` to supply the table's rows with columns that the stored files lack.
    """

    def __init__(self, warehouse: Warehouse, name: str, df: DataFrame | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.layout = VERSIONED_TABLES[name]
        self.rows = warehouse.read(name, missing_ok=True) if df is None else df
        self._folders = [Location(self.spark, path) for path in warehouse.paths(name)]

        matches = [
            match
            for f in self._folders
            if (match := _OPEN_PARTITION_PATTERN.search(f.name))
        ]
        num_buckets = int(matches[0][1]) if matches else 0
        if num_buckets and all(
            folder.name.startswith(f"{PARTITION}=") for folder in self._folders
        ):
            size = num_buckets * sum(
                folder.size() for folder in self._folders_of([matches[0][0]])
            )
        else:
            num_buckets = 0
            size = sum(folder.size() for folder in self._folders)
        self.is_bucketed = (
            size < _REBUCKET_FACTOR * BUCKET_BYTES * num_buckets
            or num_buckets == _MAX_BUCKETS
        )
        self.buckets = (
            num_buckets if self.is_bucketed else compute_bucket_count(self.spark, size)
        )
        self._changes_in_place = self.is_bucketed and warehouse.owns(name)

    def open_rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the open rows of the given partitions (default: all), with ``BUCKET_KEY``."""
        keyed_df = self.rows.withColumn(BUCKET_KEY, self._key())
        if not self.is_bucketed:
            return keyed_df.filter(f"NOT ({self.layout.closed})")
        folders = self._folders_of(
            self._open_partitions() if partitions is None else partitions
        )
        if not folders:
            return keyed_df.limit(0)
        return read_bucketed(
            self.spark, keyed_df.schema, self._pattern(folders), self._bucketing()
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the buckets to avoid shuffling them. Expects trimmed keys."""
        return df.repartition(self.buckets, self.layout.key) if self.is_bucketed else df

    def buckets_of(self, df: DataFrame) -> set[str] | None:
        """Return the open partitions for the keys in ``df``, or ``None`` for a full rewrite."""
        return (
            _collect_partition_values(df, self._open_partition())
            if self._changes_in_place
            else None
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows, read back from storage."""
        return self._write(df, FULL)

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""
        if self._changes_in_place:
            self._write(df, APPEND)
        else:
            self.replace(union_sources(self.rows, df))

    def add_columns(self, template_df: DataFrame) -> None:
        """Add the columns of ``template_df`` by appending an empty file; no rows are rewritten."""
        self.warehouse.take_over(self.name)
        with self.warehouse.output(self.name).new_load(APPEND) as folder:
            _write_schema_partition(template_df, folder)

    def replace_open_rows(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Replace the corresponding :meth:`open_rows` with ``df``, which may include closed rows.

        If ``partitions`` is given, ``df`` is assumed to be grouped by bucket and is not shuffled.
        """
        if not self._changes_in_place:
            self.replace(union_sources(self.rows.filter(self.layout.closed), df))
        elif partitions is None:
            self._write(df, PARTIAL, self._open_partitions())
        else:
            self._write(df, PARTIAL, partitions, is_grouped=True)

    def update(self, df: DataFrame, removed: DataFrame | None = None) -> UpdateResult:
        """Upsert rows by their unique ``product_id`` and delete the ``removed`` IDs in one load.

        A single join against the stored IDs yields the counts and the candidate partitions. Only
        partitions with an actual change are rewritten; if there are none, nothing is written.
        """
        source_df = df.withColumn("_is_removal", lit(False))
        if removed is not None:
            source_df = union_sources(
                source_df, removed.selectExpr("product_id", "true AS _is_removal")
            )
        partition = regexp_extract(input_file_name(), f"{PARTITION}=([^/]*)/[^/]*$", 1)
        id_partitions_df = self.rows.select("product_id", partition.alias(PARTITION))
        joined_df, observation = observe_counts(
            source_df.join(id_partitions_df, "product_id", "left"),
            inserted=f"NOT _is_removal AND {PARTITION} IS NULL",
            updated=f"NOT _is_removal AND {PARTITION} IS NOT NULL",
            removed=f"_is_removal AND {PARTITION} IS NOT NULL",
        )
        changes_df = materialize(joined_df)
        counts = [observation.get[name] for name in UpdateResult._fields[1:]]
        source_ids_df = changes_df.select(
            "product_id", isnotnull(PARTITION).alias("was_stored")
        )
        source_ids_df = broadcast_if_within(source_ids_df, observation.get["rows"])

        def apply_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            unchanged_df = target_df.join(source_ids_df, "product_id", "left_anti")
            upserts_df = changes_df.filter("NOT _is_removal").drop(
                "_is_removal", PARTITION
            )
            return union_sources(
                unchanged_df.select(*map(quoted, target_df.columns)), upserts_df
            )

        if any(counts) and not self._changes_in_place:
            self.replace(apply_changes(self.rows, changes_df))
        elif any(counts):
            changed_partitions = self._partitions_changed_by(changes_df, df.columns)
            # A row inserted as closed goes to a new partition, so it changes no existing one.
            if changed_partitions or observation.get["inserted"]:
                applicable_df = changes_df.filter(
                    isnull(PARTITION) | col(PARTITION).isin(changed_partitions)
                )
                self._write(
                    apply_changes(self._read(changed_partitions), applicable_df),
                    PARTIAL,
                    changed_partitions,
                )
        return UpdateResult(source_ids_df, *counts)

    def _partitions_changed_by(
        self, changes_df: DataFrame, columns: list[str]
    ) -> set[str]:
        values = struct(*map(quoted, columns))
        target_df = self._read(_collect_partition_values(changes_df, col(PARTITION)))
        target_df = target_df.select("product_id", values.alias("_old"))
        joined_df = changes_df.join(target_df, "product_id", "left")
        modified_df = joined_df.filter(
            col("_is_removal") | ~values.eqNullSafe(col("_old"))
        )
        stays_open = expr(f"NOT (_is_removal OR {self.layout.closed})")
        old_and_new_partitions = array(
            PARTITION, when(stays_open, self._open_partition())
        )
        return _collect_partition_values(modified_df, explode(old_and_new_partitions))

    def _write(
        self,
        df: DataFrame,
        kind: str,
        replaced_partitions: Collection[str] = (),
        is_grouped: bool = False,
    ) -> DataFrame:
        df = df.drop(*LAYOUT_COLUMNS)
        is_closed = expr(self.layout.closed)
        with self.warehouse.output(self.name).new_load(kind) as folder:
            # Include the load number so that a closed partition never replaces an earlier one.
            change_date = col(LAST_CHANGE)
            load_number = lit(folder.name.partition("-")[0])
            closed_partition = concat_ws(
                "-", lit("closed"), change_date.cast("string").substr(1, 7), load_number
            )
            dated_df = df.withColumn(
                LAST_CHANGE, to_local_date(greatest(*self.layout.times))
            )
            output_df = dated_df.withColumns(
                {
                    BUCKET_KEY: when(~is_closed, self._key()),
                    PARTITION: when(is_closed, closed_partition).otherwise(
                        self._open_partition()
                    ),
                    "_closing_day": when(is_closed, change_date),
                }
            )
            if not is_grouped:
                output_df = output_df.hint("rebalance", PARTITION, "_closing_day")
            write_bucketed(
                output_df.drop("_closing_day"), folder, self._bucketing(), [PARTITION]
            )
            if not (written_names := folder.data_names()):
                _write_schema_partition(df, folder)
            for name in {
                f"{PARTITION}={partition}" for partition in replaced_partitions
            } - set(written_names):
                (folder / name).make_folder()
        return self.spark.read.schema(df.schema).parquet(str(folder)).drop(PARTITION)

    def _read(self, partitions: Collection[str]) -> DataFrame:
        paths = [str(folder) for folder in self._folders_of(partitions)]
        return read_paths(self.spark, self.rows.schema, paths)

    def _folders_of(self, partitions: Collection[str]) -> list[Location]:
        return [
            f
            for f in self._folders
            if f.name.removeprefix(f"{PARTITION}=") in partitions
        ]

    def _pattern(self, bucket_folders: list[Location]) -> str:
        """Build a glob for the bucket folders.

        Spark resolves each path separately, so a load that supplies every bucket uses a wildcard.
        """
        root = self.warehouse.home(self.name) / self.name
        paths = [
            PurePosixPath(str(folder).removeprefix(f"{root}/"))
            for folder in bucket_folders
        ]
        wildcard_loads = [
            load
            for load, n in Counter(p.parent for p in paths).items()
            if n == self.buckets
        ]
        literal_paths = (
            str(path) for path in paths if path.parent not in wildcard_loads
        )
        return root.qualified().any_of(
            literal_paths, (f"{load}/{PARTITION}=open-*" for load in wildcard_loads)
        )

    def _key(self) -> Column:
        key = self.layout.key
        return strip(key) if dict(self.rows.dtypes)[key] == "string" else col(key)

    def _bucketing(self) -> BucketSpec:
        return BucketSpec(BUCKET_KEY, self.buckets, LAST_CHANGE)

    def _open_partition(self) -> Column:
        """Return each row's open partition name, using the same hash as Spark's bucketing."""
        bucket = pmod(F.hash(self._key()), lit(self.buckets))
        return concat(lit("open-"), bucket, lit(f"-of-{self.buckets}"))

    def _open_partitions(self) -> set[str]:
        return {f"open-{bucket}-of-{self.buckets}" for bucket in range(self.buckets)}


def _write_schema_partition(df: DataFrame, load_folder: Location) -> None:
    df.limit(0).write.parquet(str(load_folder / f"{PARTITION}=columns"))


def _collect_partition_values(df: DataFrame, partition: Column) -> set[str]:
    return {name for (name,) in df.select(partition).distinct().collect() if name}
