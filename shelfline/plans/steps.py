"""Helpers for job steps: caching, failure isolation and concurrent execution."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes. Partitions on a lost executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def failure_contained(step: str) -> Iterator[None]:
    """Log and suppress any exception from this step so that the job's other steps can continue."""
    try:
        yield
    except Exception:
        logger.exception("%s failed and stays as it was", step)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in parallel threads, so small ones use cores large ones leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
