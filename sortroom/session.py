"""SparkSession configuration and helpers for running concurrent Spark jobs from one driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may contain an entire message or file, so keep columnar batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    # One load overflows the default codegen cache, so a stream would recompile every class per micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "sortroom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently and return their results in submission order.

    Waits for all actions to finish before raising the first error, so no writes are left in flight.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
