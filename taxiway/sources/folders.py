"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SUCCESS_MARKER = "_SUCCESS"
SWAP_RECORD_FILE = "_swap.json"
RERUNS_DIR = "_reruns"

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class ForeignFilesError(OSError):
    """Raised when an output directory contains files that were not written by Spark."""


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = _get_hadoop_path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the catalog and readers resolve the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker for a directory written in multiple steps."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.createNewFile(marker_path)


def read_bytes(spark: SparkSession, path: str, most: int = 2**31 - 1) -> bytes:
    """Read up to ``most`` bytes from the start of a file into driver memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        stream = file_system.open(hadoop_path)
    except Py4JJavaError as error:
        if file_system.exists(hadoop_path):
            raise
        raise FileNotFoundError(path) from error
    with closing(stream):
        return bytes(stream.readNBytes(most))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parents. Atomicity is not guaranteed."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def move_files(
    spark: SparkSession, source: str, target: str, names: Iterable[str]
) -> None:
    """Move the named entries from the source directory to the target directory."""
    for name in sorted(names):
        move(spark, f"{source}/{name}", f"{target}/{name}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths that the caller created during this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def check_no_foreign_files(spark: SparkSession, folder: str) -> None:
    """Raise ``ForeignFilesError`` if the directory contains anything other than Spark output."""
    if foreign := [
        name for name in list_children(spark, folder) if not _is_spark_output(name)
    ]:
        raise ForeignFilesError(f"not replacing {folder}: it holds {foreign[0]}")


def write_new(rows: DataFrame, folder: str, /, **metrics: Column) -> dict[str, Any]:
    """Write Parquet to a directory that must not exist yet and return the observed ``metrics``."""
    options = {"format": "parquet", "mode": "errorifexists", _MARK_SUCCESS_CONF: True}
    return _write(rows, folder, metrics, options)


def write_pending(rows: DataFrame, folder: str, **options: Any) -> int:
    """Write Parquet to a new directory and return the row count. Commit with ``mark_complete``."""
    options |= {"format": "parquet", "mode": "errorifexists", _MARK_SUCCESS_CONF: False}
    return _write(rows, folder, {"rows": count("*")}, options)["rows"]


def write_output(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    verify: Callable[[str, int], None] | None = None,
    **options: Any,
) -> int:
    """Safely overwrite a job's output and return the row count.

    Spark's overwrite mode deletes before writing, so a failed rerun would lose the data. Instead,
    the previous output stays in place until the new one is complete, and is then backed up to a
    sibling ``_reruns`` directory. Raises ``ForeignFilesError`` if the directory contains anything
    other than Spark output.

    ``verify`` is called with the new output's path and row count. If it raises, the output is never
    marked complete. Any swap interrupted in a previous run is completed first.
    """
    spark = rows.sparkSession
    options |= {
        "format": file_format,
        "mode": "append",
        _MARK_SUCCESS_CONF: verify is None,
    }

    def write_and_verify(target: str) -> int:
        row_count = _write(rows, target, {"rows": count("*")}, options)["rows"]
        if verify:
            verify(target, row_count)
            mark_complete(spark, target)
        return row_count

    parent, _, name = absolute_uri(spark, folder).rpartition("/")
    keep_in = f"{parent}/{RERUNS_DIR}"
    if not exists(spark, folder) and (
        swap_dir := _find_interrupted_swaps(spark, keep_in).get(name)
    ):
        move(spark, f"{swap_dir}/new", folder)
    if not list_children(spark, folder):
        return write_and_verify(folder)
    check_no_foreign_files(spark, folder)
    rerun_dir = new_rerun_folder(keep_in, name)
    row_count = write_and_verify(f"{rerun_dir}/new")
    move(spark, folder, f"{rerun_dir}/replaced")
    move(spark, f"{rerun_dir}/new", folder)
    return row_count


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path for ``write_output``, replacing existing output only if the block succeeds."""
    if not list_children(spark, folder):
        yield folder
        return
    check_no_foreign_files(spark, folder)
    parent, _, name = absolute_uri(spark, folder).rpartition("/")
    rerun_dir = new_rerun_folder(f"{parent}/{RERUNS_DIR}", name)
    yield f"{rerun_dir}/new"
    move(spark, folder, f"{rerun_dir}/replaced")
    move(spark, f"{rerun_dir}/new", folder)


def save_result(rows: DataFrame, folder: str, **options: Any) -> DataFrame:
    """Write Parquet with ``write_output`` and return a DataFrame that reads it back."""
    write_output(rows, folder, **options)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def new_rerun_folder(keep_in: str, name: str) -> str:
    """Return a timestamped path under ``keep_in`` for staging and backing up output ``name``."""
    return f"{keep_in}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _find_interrupted_swaps(spark: SparkSession, keep_in: str) -> dict[str, str]:
    """Map output names to their latest rerun directory, if it has both ``replaced`` and ``new``.

    Such a rerun was either interrupted between its two renames or is still in progress.
    """
    latest = {
        name.rpartition("-")[0]: f"{keep_in}/{name}"
        for name in list_children(spark, keep_in)
    }
    return {
        name: path
        for name, path in latest.items()
        if list_children(spark, path) == ["new", "replaced"]
    }


@cache
def _get_hadoop_path_class(jvm: Any) -> Any:
    """Return the Hadoop ``Path`` class, cached because each attribute lookup is a JVM call."""
    return jvm.org.apache.hadoop.fs.Path


def _is_spark_output(name: str) -> bool:
    prefixes = ("part-", SUCCESS_MARKER, SWAP_RECORD_FILE, "_temporary")
    is_partition = "=" in name
    return is_partition or name.removeprefix(".").startswith(prefixes)


def _write(
    rows: DataFrame, folder: str, metrics: dict[str, Column], options: dict[str, Any]
) -> dict[str, Any]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    rows.write.save(folder, **options)
    return observation.get if metrics else {}
