"""Per-batch audit metrics: the number of rows read and the row count for each outcome."""

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQueryListener

from shelfline.sources.storage import Location
from shelfline.sources.warehouse import create_empty_table
from shelfline.streaming.sinks import Batch

# Maximum time to wait for Spark's pending progress events at the end of a run.
REPORT_SECONDS = 30


class BatchMetricsStore(StreamingQueryListener):
    """Stores a stream's observed metrics as one small JSON file per batch.

    Spark collects the metrics while computing a batch and reports them after the commit, so no
    extra scan is needed. A progress event can be lost on shutdown or duplicated by a replay, so
    writes are idempotent and :meth:`settle` backfills missing entries.
    """

    def __init__(self, folder: Location, outcomes: Sequence[str]):
        self.folder, self.outcomes = folder, outcomes
        self._metrics = f"ledger_{uuid.uuid4().hex}"
        self._awaited: set[Batch] = set()
        self._changed = threading.Condition()

    def observed(self, stream_df: DataFrame, generation: int) -> DataFrame:
        """Attach row count metrics by ``outcome``. Each batch must be computed only once."""
        counts = (
            count_if(col("outcome") == name).alias(name) for name in self.outcomes
        )
        generation = lit(generation).alias("generation")
        return stream_df.observe(
            self._metrics, generation, count("*").alias("rows_read"), *counts
        )

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Listen for progress events from the streams that run inside the ``with`` block."""
        streams = self.folder.spark.streams
        streams.addListener(self)
        try:
            yield
            with self._changed:
                self._changed.wait_for(lambda: not self._awaited, REPORT_SECONDS)
        finally:
            streams.removeListener(self)

    def expect(self, batch: Batch) -> None:
        """Mark a batch as awaiting its progress event."""
        with self._changed:
            self._awaited.add(batch)

    def settle(
        self, batches: Sequence[Batch], count_outcomes: Callable[[Batch], Mapping]
    ) -> None:
        """Backfill missing entries for one generation's stored batches by recounting outcomes."""
        existing_files = (
            set((self.folder / str(batches[0].generation)).names()) if batches else ()
        )
        for batch in (
            batch for batch in batches if self._file(batch).name not in existing_files
        ):
            counts = dict.fromkeys(self.outcomes, 0) | dict(count_outcomes(batch))
            self._enter(
                batch, {"rows_read": sum(counts.values()), **counts, "is_recount": True}
            )

    def read(self, generation: int) -> DataFrame:
        """Return one row per ``batch`` with ``rows_read`` and the row count for each outcome."""
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("batch", "rows_read", *self.outcomes)
        )
        spark = self.folder.spark
        folder = self.folder / str(generation)
        schema = f"{counts_ddl}, is_recount boolean"
        if not folder.exists():
            return create_empty_table(spark, schema)
        return spark.read.json(str(folder), schema)

    def onQueryProgress(self, event) -> None:
        if metrics := event.progress.observedMetrics.get(self._metrics):
            counts = metrics.asDict()
            batch = Batch(counts.pop("generation"), event.progress.batchId)
            self._enter(batch, counts | {"is_recount": False})

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def _enter(self, batch: Batch, entry: dict) -> None:
        with self._changed:
            if not self._file(batch).exists():
                self._file(batch).publish(
                    json.dumps({"batch": batch.number, **entry}) + "\n"
                )
            self._awaited.discard(batch)
            self._changed.notify_all()

    def _file(self, batch: Batch) -> Location:
        return self.folder / str(batch.generation) / f"{batch.number:08d}.json"
