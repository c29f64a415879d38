"""Run checkpointed streaming queries and restart them when their source table is replaced."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.session import default_settings
from shelfline.sources.storage import Location
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.feeds import FolderStreamSource, TableStreamSource
from shelfline.streaming.sinks import Batch

# Polling interval for checking whether a running stream's source table has been replaced.
WATCH_SECONDS = 30

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    warehouse: Warehouse,
    name: str,
    source: TableStreamSource | FolderStreamSource,
    build_stream: Callable[[], DataFrame],
    process_batch: Callable[[DataFrame, Batch], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of ``build_stream()``, which reads ``source``.

    Runs until all available data is processed or, if ``source.every`` is set, until the query is
    stopped. On restart Spark replays the last batch with the same ID, so ``process_batch`` must be
    idempotent. Each source generation has its own checkpoint and state, and its first batch must
    overwrite the output of earlier generations.
    """
    spark = warehouse.spark

    def start_query(generation: int) -> StreamingQuery:
        writer = (
            build_stream()
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                str(get_checkpoint_location(warehouse, name, generation)),
            )
            .foreachBatch(
                lambda df, batch_id: process_batch(df, Batch(generation, batch_id))
            )
        )
        if source.every:
            writer = writer.trigger(processingTime=source.every)
        elif isinstance(source, TableStreamSource):
            writer = writer.trigger(availableNow=True)
        return writer.start()

    completed_generation = None
    while (generation := source.generation()) != completed_generation:
        with default_settings(spark, _stream_settings(spark)):
            query = start_query(generation)
            try:
                _await_query(query, source, generation)
            finally:
                query.stop()
        completed_generation = generation


def get_checkpoint_location(
    warehouse: Warehouse, name: str, generation: int = 0
) -> Location:
    """Return the checkpoint directory that holds a stream's offsets and state."""
    return warehouse.out_dir / "checkpoints" / name / str(generation)


def _await_query(
    query: StreamingQuery,
    source: TableStreamSource | FolderStreamSource,
    generation: int,
) -> None:
    if source.every:
        while (
            not query.awaitTermination(WATCH_SECONDS)
            and source.generation() == generation
        ):
            continue
    elif isinstance(source, TableStreamSource):
        query.awaitTermination()
    else:
        # Python data sources have no trigger that runs multiple batches and then terminates.
        query.processAllAvailable()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a RocksDB state store with one partition per core.

    State is never evicted, so it belongs on disk. File listing parallelism is also capped, because
    by default Spark would launch one task per incoming file just to look up its size.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": num_cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
