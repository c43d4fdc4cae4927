"""Shared scratch storage for materializing DataFrames and truncating their lineage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, and Spark plans downstream joins using their actual size instead of an estimate.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from taxiway.session import is_single_machine
from taxiway.sources.folders import remove_own, write_new

_RUN_FOLDER = f"taxiway-{uuid.uuid4().hex}"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{_shared_root(spark)}/{_RUN_FOLDER}/{purpose}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from it."""
    remove_own(spark, f"{_shared_root(spark)}/{_RUN_FOLDER}")


class Staged:
    """A DataFrame materialized in a new scratch directory, with metrics observed during the write.

    Upstream shuffle files are cleaned up as soon as the write finishes. When used as a context
    manager, it returns the staged DataFrame and deletes its files on exit.
    """

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        spark = rows.sparkSession
        self._folder = new_folder(spark, "stage")
        with _shuffle_cleanup_enabled(spark):
            self.metrics: dict[str, Any] = write_new(rows, self._folder, **metrics)
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the staged files. Call only when no downstream query still needs them."""
        remove_own(self.rows.sparkSession, self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so reuse does not recompute it."""
    return Staged(rows).rows


def store_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], DataFrame], /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``Staged``, but delegate the write to ``write_fn``, which returns the stored DataFrame.

    ``write_fn`` must evaluate its input in a single action. The metrics cover all input rows,
    including any that are not written.
    """
    observation = Observation()
    with _shuffle_cleanup_enabled(rows.sparkSession):
        stored_df = write_fn(
            rows.observe(
                observation, *(value.alias(name) for name, value in metrics.items())
            )
        )
    return stored_df, observation.get


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection.

    Threads may stage data concurrently, so usage is reference-counted and the last thread to exit
    restores the setting.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _previous_cleanup_settings.pop(spark)
                )


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_local_scratch_root().name}"


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="taxiway-", ignore_cleanup_errors=True)
