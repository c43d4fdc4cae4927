"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from taxiway.session import build_session
from taxiway.sources import folders
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a DST time zone, to catch results that depend on the session zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins to mimic large-data plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def lose_rows(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that simulates data loss in subsequent writes.

    Once it is called, each write stores only one row but reports the full input row count.
    """
    original_write = folders._write

    def write_one_row(df, *args):
        return original_write(df.limit(1), *args) | {"rows": df.count()}

    return lambda: monkeypatch.setattr(folders, "_write", write_one_row)


@pytest.fixture
def count_reads(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[object, str], Accumulator]:
    """Return a function that patches a reader to count rows in an accumulator.

    The count covers the rows that all subsequent jobs read from the reader's DataFrames.
    """

    def patch_reader(target: object, reader_name: str) -> Accumulator:
        original_read = getattr(target, reader_name)
        row_count = spark.sparkContext.accumulator(0)

        def count_row() -> bool:
            row_count.add(1)
            return True

        count_udf = udf(count_row, "boolean").asNondeterministic()
        monkeypatch.setattr(
            target,
            reader_name,
            lambda *args, **kwargs: original_read(*args, **kwargs).filter(count_udf()),
        )
        return row_count

    return patch_reader


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the largest sample dataset, for tests that need many rows."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with many ties, boundary values, hot keys and dirty rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
