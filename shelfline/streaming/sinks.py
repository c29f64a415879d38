"""Exactly-once table sinks whose write cost is proportional to the micro-batch size."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from shelfline.operators.picks import first_per_key
from shelfline.operators.schemas import union_sources
from shelfline.operators.skew import HotKeys, salted_join
from shelfline.sources.warehouse import Warehouse, read_paths

# A keyed table is compacted into a single load once it has accumulated this many loads.
COMPACT_AFTER = 16

_BATCH_TAG = re.compile(r"batch(\d+)\.(\d+)")


class Batch(NamedTuple):
    """A micro-batch identifier. Numbering restarts at 0 for each ``generation`` of the source."""

    generation: int
    number: int

    @property
    def tag(self) -> str:
        """The tag attached to the loads written by this batch."""
        return f"batch{self.generation}.{self.number}"


class AppendTableSink:
    """A sink that appends one load per micro-batch and overwrites the table on a new generation."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str):
        self.warehouse, self.name = warehouse, name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.output = warehouse.output(name)

    def has(self, batch: Batch) -> bool:
        """Return whether the batch is already written. Only the last batch can be replayed."""
        return batch in self.batches()[-1:]

    def batches(self) -> list[Batch]:
        """Return the batches that wrote the table's current loads."""
        matches = (
            _BATCH_TAG.fullmatch(load.tag or "") for load in self.output.current_loads()
        )
        return [Batch(*map(int, match.groups())) for match in matches if match]

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the batch's rows, unless the batch is already written."""
        if not self.has(batch):
            write = self.warehouse.append if batch.number else self.warehouse.replace
            write(self.name, df, batch.tag)

    def replace(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite the table with ``df``, which must include the batch's changes."""
        self.warehouse.replace(self.name, df, batch.tag)

    def written_by(self, batch: Batch) -> DataFrame:
        """Read the load written by the given batch."""
        loads = self.output.current_loads()
        return self._read([str(load.folder) for load in loads if load.tag == batch.tag])

    def read(self) -> DataFrame:
        """Read all rows written so far. The result is empty before the first batch."""
        return self._read(self.output.current_paths())

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_paths(self.warehouse.spark, self.schema, paths)


class KeyedTable:
    """A merge-on-read table: batches append changes, and reads return the latest row per key.

    Files are sorted by the ``order`` column, so filters on it benefit from data skipping.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        order: str | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        self.changes = AppendTableSink(
            warehouse, name, f"{schema_ddl}, _batch bigint, _gone boolean"
        )
        self.key = key
        self.order = order
        self.compact_after = compact_after

    @classmethod
    def stored(cls, warehouse: Warehouse, name: str) -> "KeyedTable":
        """Open an existing table for reading, inferring its schema and key from the files."""
        changes_df = warehouse.read(name)
        key = changes_df.schema["_batch"].metadata["key"]
        return cls(warehouse, name, changes_df.drop("_batch", "_gone").schema, key)

    def has(self, batch: Batch) -> bool:
        """Return whether the batch is already written and is being replayed."""
        return self.changes.has(batch)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch,
        delete: Column | None = None,
        superseding: DataFrame | None = None,
    ) -> None:
        """Insert or update rows by key.

        Rows that match the ``delete`` condition delete their key instead. Keys in ``superseding``
        are also deleted, unless they appear in ``df``.
        """
        if self.has(batch):
            # Spark commits a batch's state only if the batch is fully evaluated.
            df.write.format("noop").mode("append").save()
            return
        changes_df = df.withColumn("_gone", lit(False) if delete is None else delete)
        num_loads = self._loads() if batch.number else 0
        if superseding is not None and num_loads:
            tombstones_df = superseding.selectExpr(*self.key, "true AS _gone")
            changes_df = first_per_key(
                union_sources(changes_df, tombstones_df), self.key, ["_gone"]
            )
        batch_id = lit(batch.number).cast("bigint")
        changes_df = changes_df.select(
            "*", batch_id.alias("_batch", metadata={"key": list(self.key)})
        )
        if 0 < num_loads < self.compact_after:
            self.changes.append(self._sorted(changes_df), batch)
        else:
            combined_df = (
                changes_df.unionByName(self.changes.read()) if num_loads else changes_df
            )
            self.changes.replace(
                self._sorted(self._live_rows(combined_df, num_loads + 1)), batch
            )

    def skip(self, batch: Batch) -> None:
        """Handle a batch with no changes. Batch 0 still clears the previous generation's rows."""
        if not batch.number and not self.has(batch):
            self.upsert(self.read().limit(0), batch)

    def written_by(self, batch: Batch) -> DataFrame:
        """Return the rows upserted by the given batch, which must be the latest one."""
        upserted_df = self.changes.written_by(batch).filter(
            f"_batch = {batch.number} AND NOT _gone"
        )
        return upserted_df.drop("_batch", "_gone")

    def read(
        self,
        matching: DataFrame | None = None,
        hot: HotKeys | None = None,
        scan: str = "true",
    ) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on a subset of the key columns.

        The ``scan`` predicate is pushed down to the files, before the latest row per key is
        selected. If it references non-key columns, the result can therefore include stale rows.
        """
        changes_df = self.changes.read().filter(scan)
        if matching is not None:
            changes_df = salted_join(
                changes_df, matching, matching.columns, "left_semi", hot
            )
        return self._live_rows(changes_df, self._loads()).drop("_batch", "_gone")

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.order) if self.order else df

    def _loads(self) -> int:
        return len(self.changes.output.current_loads())

    def _live_rows(self, changes_df: DataFrame, num_loads: int) -> DataFrame:
        latest_df = (
            first_per_key(changes_df, self.key, [desc("_batch")])
            if num_loads > 1
            else changes_df
        )
        return latest_df.filter("NOT _gone")
