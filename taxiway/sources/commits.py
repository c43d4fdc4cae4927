"""Atomic multi-folder commits on storage without an atomic rename.

On an object store a rename is a copy followed by a delete and can fail partway, so readers never
rely on one. A commit has four steps:

1. New files are written to a staging folder and validated there.
2. Each target folder gets a *commit record* listing its files before and after the commit. From
   then on, readers use only the files that the record lists. The staged files are moved in.
3. A single empty commit marker is created, which atomically switches all records to "after".
4. Each folder is *finalized*: old files are archived in ``_reruns``, and the record is removed last.

A finalized folder is plain Spark output again, which any tool can read. If a run is interrupted,
readers keep using the record, and the next commit to that folder first rolls it forward or back,
depending on whether the marker exists. Each folder supports only one writer at a time.
"""

import json
import uuid
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from taxiway.session import map_concurrently
from taxiway.sources import folders
from taxiway.sources.folders import SUCCESS_MARKER, SWAP_RECORD_FILE

COMMIT_MARKERS_DIR = "_commits"


class ConcurrentCommitError(OSError):
    """Another run changed a folder while this one was committing to it."""


class _CommitRecord(NamedTuple):
    """A folder's files before and after a commit; None means it has no complete output."""

    commit: str
    before: list[str] | None
    after: list[str] | None


class _FolderSwap(NamedTuple):
    folder: str
    draft: str | None
    keep_in: str


def list_committed_files(
    spark: SparkSession, root: str, folder: str
) -> list[str] | None:
    """Return the names of a folder's committed data files, or None if it has no complete output."""
    while SWAP_RECORD_FILE in (names := folders.list_children(spark, folder)):
        record = _read_commit_record(spark, folder)
        committed = record and _is_committed(spark, root, record)
        if folders.list_children(spark, folder) == names:
            if record:
                return record.after if committed else record.before
            break
    return _filter_data_files(names) if SUCCESS_MARKER in names else None


class Commit:
    """A context manager that atomically commits changes to folders under ``root`` on exit.

    If the block raises, no changes are applied. Multiple threads may add changes to one commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._name = uuid.uuid4().hex
        self._drafts = f"{root}/{folders.RERUNS_DIR}/_drafts/{self._name}"
        self._swaps: list[_FolderSwap] = []

    def new_draft(self) -> str:
        """Return a unique staging path on the same storage, hidden from readers."""
        return f"{self._drafts}/{uuid.uuid4().hex[:12]}"

    def replace(self, folder: str, staging_dir: str, archive_dir: str) -> None:
        """On commit, replace the folder's files with the staged ones.

        The old files are moved to ``archive_dir``.
        """
        folders.check_no_foreign_files(self._spark, folder)
        self._swaps.append(_FolderSwap(folder, staging_dir, archive_dir))

    def withdraw(self, folder: str, archive_dir: str) -> None:
        """On commit, remove the folder if it exists and move its files to ``archive_dir``."""
        if folders.exists(self._spark, folder):
            self._swaps.append(_FolderSwap(folder, None, archive_dir))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if not exc_type and self._swaps:
            marker = f"{self._root}/{COMMIT_MARKERS_DIR}/{self._name}"
            map_concurrently(self._spark, self._begin, self._swaps)
            records = dict(
                zip(self._swaps, map(self._own_record, self._swaps), strict=True)
            )
            folders.write_text(self._spark, marker, "")
            map_concurrently(
                self._spark, lambda swap: self._settle(swap, records[swap]), records
            )
            folders.remove_own(self._spark, marker)
        folders.remove_own(self._spark, self._drafts)

    def _begin(self, swap: _FolderSwap) -> None:
        spark = self._spark
        if pending_record := _read_commit_record(spark, swap.folder):
            self._settle(swap, pending_record)
        new_files = swap.draft and _filter_data_files(
            folders.list_children(spark, swap.draft)
        )
        record = _CommitRecord(
            self._name, list_committed_files(spark, self._root, swap.folder), new_files
        )
        folders.write_text(
            spark, f"{swap.folder}/{SWAP_RECORD_FILE}", json.dumps(record._asdict())
        )
        folders.move_files(spark, swap.draft, swap.folder, new_files or [])

    def _own_record(self, swap: _FolderSwap) -> _CommitRecord:
        record = _read_commit_record(self._spark, swap.folder)
        if not record or record.commit != self._name:
            raise ConcurrentCommitError(f"another run is writing to {swap.folder}")
        return record

    def _settle(self, swap: _FolderSwap, record: _CommitRecord) -> None:
        """Finalize the folder, leaving only the files already visible to readers. Safe to retry."""
        spark, folder = self._spark, swap.folder
        parent, _, name = folder.rpartition("/")
        archive_dir = folders.new_rerun_folder(swap.keep_in, name)
        existing_files = set(folders.list_children(spark, folder)) - {SWAP_RECORD_FILE}
        new_files = set(record.after or ())
        if not _is_committed(spark, self._root, record):
            folders.move_files(
                spark, folder, f"{archive_dir}/abandoned", existing_files & new_files
            )
        elif record.after is None:
            folders.move_files(spark, folder, f"{archive_dir}/replaced", existing_files)
            folders.move_files(spark, parent, archive_dir, [name])
            return
        else:
            folders.move_files(
                spark,
                folder,
                f"{archive_dir}/replaced",
                existing_files - new_files - {SUCCESS_MARKER},
            )
            folders.mark_complete(spark, folder)
        if record.commit == self._name:
            folders.remove_own(spark, f"{folder}/{SWAP_RECORD_FILE}")
        else:
            folders.move_files(spark, folder, archive_dir, [SWAP_RECORD_FILE])


def _read_commit_record(spark: SparkSession, folder: str) -> _CommitRecord | None:
    """Read a folder's commit record, or return None if there is none.

    A truncated record is treated as missing, since no files had been moved yet.
    """
    path = f"{folder}/{SWAP_RECORD_FILE}"
    if not folders.exists(spark, path):
        return None
    try:
        return _CommitRecord(**json.loads(folders.read_bytes(spark, path)))
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def _is_committed(spark: SparkSession, root: str, record: _CommitRecord) -> bool:
    return folders.exists(spark, f"{root}/{COMMIT_MARKERS_DIR}/{record.commit}")


def _filter_data_files(names: list[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]
