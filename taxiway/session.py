"""Helpers for building a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, including the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative jobs and multi-table loads exceed the default of 100 and keep recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("taxiway").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where every task can access the driver's disk."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run independent jobs concurrently, so that a small table does not leave the cluster idle.

    Results are returned in the order of ``jobs``. The first failure is raised after all jobs have
    finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``job`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
