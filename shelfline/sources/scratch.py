"""Scratch storage that survives executor loss.

All data is stored under ``spark.checkpoint.dir``. Only a local session may leave that setting
unset, in which case the system temp directory is used.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.storage import Location

_SETUP_LOCK = threading.Lock()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a folder that all executors can access. It is deleted when the session ends."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    folder = Location(spark, base_dir).qualified() / f"shelfline-{uuid.uuid4().hex}"
    folder.make_session_folder()
    return folder


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Compute a DataFrame once and persist it to shared storage, truncating its lineage.

    Iterative callers must set ``as_table``. A checkpoint inherits its plan's size estimate, which
    every join multiplies, until big-integer arithmetic dominates query planning time.
    """
    spark = df.sparkSession
    if as_table:
        folder = str(create_scratch_folder(spark) / "rows")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)
    with _SETUP_LOCK:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(str(create_scratch_folder(spark)))
    return df.checkpoint()
