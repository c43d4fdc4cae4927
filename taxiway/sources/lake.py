"""Data lake storage: a full snapshot per table and run date, at ``ZONE/SYSTEM/TABLE/YYYY-MM-DD``.

Snapshots accumulate, so readers always select exactly one. Reading a table's entire directory would
duplicate every row once per run. A snapshot is published only after it has been read back and
validated. Publishing is atomic even if the storage does not support atomic renames.
"""

import re
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxiway.operators.frames import create_small_df
from taxiway.session import map_concurrently
from taxiway.sources import folders
from taxiway.sources.commits import Commit, list_committed_files
from taxiway.sources.csv_files import PLAIN_STYLE, CsvStyle, read_csv, write_csv
from taxiway.sources.csv_records import read_split_csv


class ReconciliationError(RuntimeError):
    """Raised when the rows written to a table do not match the rows read from the source."""


def reconcile_row_counts(table: str, rows_read: int, rows_written: int) -> None:
    """Raise ``ReconciliationError`` if the row counts differ."""
    if rows_read != rows_written:
        raise ReconciliationError(
            f"{table}: {rows_read} rows read but {rows_written} written"
        )


class Zone(StrEnum):
    """Lake zones. ``RAW`` stores CSV extracts and the others store Parquet.

    ``ARCHIVE`` holds old raw snapshots. Files in ``TYPED`` are never moved because a catalog
    references them: each run adds a numbered subdirectory under its date's directory.
    """

    RAW = "raw"
    TYPED = "typed"
    QUARANTINE = "quarantine"
    ARCHIVE = "archive"


class OnEmpty(StrEnum):
    """How to handle an empty extract: skip the snapshot, or write a header-only one."""

    SKIP = "skip"
    HEADER = "header"


@dataclass(frozen=True)
class LakeTable:
    """A lake table stored as dated snapshots."""

    spark: SparkSession
    root: str
    system: str
    name: str
    zone: Zone = Zone.RAW

    def relative_folder(self, day: date) -> str:
        """Return a snapshot's path relative to the lake root."""
        return f"{self._table_folder}/{day.isoformat()}"

    def folder(self, day: date) -> str:
        """Return a snapshot's full path."""
        return f"{self.root}/{self.relative_folder(day)}"

    @property
    def archive(self) -> "LakeTable":
        """This table in the archive zone. Raw zone reads fall back to its snapshots."""
        return replace(self, zone=Zone.ARCHIVE)

    def write(
        self,
        rows: DataFrame,
        day: date,
        on_empty: OnEmpty = OnEmpty.HEADER,
        style: CsvStyle = PLAIN_STYLE,
        verify: Callable[[DataFrame, int], None] | None = None,
        commit: Commit | None = None,
        *,
        pending: bool = False,
    ) -> int | None:
        """Write the snapshot for ``day`` and return its row count, or None if it was skipped.

        ``rows`` is evaluated once. A rerun overwrites only that date, and a skipped write removes
        any existing snapshot for it. Before publishing, ``verify`` is called with the data read
        back and the written row count; by default, the row counts are reconciled. Outside the typed
        zone, a snapshot in a ``commit`` is published atomically with the rest of that commit. In
        the typed zone, a ``pending`` snapshot is hidden until its ``last_run`` is marked complete.
        """

        def verify_snapshot(folder: str, rows_written: int) -> None:
            stored_df = self._read_files([folder], rows.schema)
            if verify:
                verify(stored_df, rows_written)
            else:
                reconcile_row_counts(self.name, rows_written, stored_df.count())

        if self.zone == Zone.TYPED:
            if commit or on_empty == OnEmpty.SKIP:
                raise ValueError(
                    "typed snapshots are always stored, and published by the catalog"
                )
            run_dir = f"{self.folder(day)}/{max(map(int, self._runs(day)), default=0) + 1:06d}"
            if not pending:
                return folders.write_output(
                    rows, run_dir, verify=verify_snapshot, compression="zstd"
                )
            rows_written = folders.write_pending(rows, run_dir, compression="zstd")
            verify_snapshot(run_dir, rows_written)
            return rows_written

        with nullcontext(commit) if commit else Commit(self.spark, self.root) as txn:
            staging_dir = txn.new_draft()
            if self.zone == Zone.RAW:
                rows_written = write_csv(rows, staging_dir, style, verify_snapshot)
            else:
                options = {"compression": "zstd"} if self.zone == Zone.ARCHIVE else {}
                rows_written = folders.write_output(
                    rows, staging_dir, verify=verify_snapshot, **options
                )
            if rows_written or on_empty == OnEmpty.HEADER:
                txn.replace(self.folder(day), staging_dir, self._kept_folder)
                return rows_written
            for table in [self, self.archive] if self.zone == Zone.RAW else [self]:
                txn.withdraw(table.folder(day), table._kept_folder)
            return None

    def withdraw(self, day: date) -> None:
        """Remove a snapshot from this zone, keeping a backup in ``_reruns`` as overwrites do."""
        with Commit(self.spark, self.root) as txn:
            txn.withdraw(self.folder(day), self._kept_folder)

    def locations(self) -> dict[date, str]:
        """Return the directory of each complete snapshot in this zone, keyed by date."""
        paths_by_date = {day: self.location(day) for day in self._dated_folders()}
        return {day: folder for day, folder in paths_by_date.items() if folder}

    def location(self, day: date) -> str | None:
        """Return the directory of a date's complete snapshot, or None, without listing others."""
        if self.zone != Zone.TYPED:
            return self.folder(day) if self._files(day) or self._upload(day) else None
        run_dirs = [f"{self.folder(day)}/{run}" for run in reversed(self._runs(day))]
        candidates = [*run_dirs, self.folder(day)]
        return next(
            (path for path in candidates if folders.is_complete(self.spark, path)), None
        )

    def last_run(self, day: date) -> str:
        """Return the latest run directory of a typed snapshot, whether or not it is complete."""
        return f"{self.folder(day)}/{max(self._runs(day), key=int)}"

    def uploads(self) -> dict[date, str]:
        """Return the paths of externally uploaded ``TABLE.csv`` snapshots, keyed by date."""
        paths_by_date = {day: self._upload(day) for day in self._dated_folders()}
        return {day: path for day, path in paths_by_date.items() if path}

    def dates(self) -> list[date]:
        """Return the sorted dates of all complete snapshots, including empty and archived ones."""
        archived = self.archive.locations() if self.zone == Zone.RAW else {}
        return sorted(self.locations() | archived)

    def date_as_of(self, as_of: date) -> date | None:
        """Return the date of the latest complete snapshot on or before ``as_of``."""
        return max((day for day in self.dates() if day <= as_of), default=None)

    def read(self, day: date, schema: StructType | None = None) -> DataFrame:
        """Read one snapshot. Pass ``schema`` to skip inference; raw columns are always strings.

        An uploaded file is split across tasks and read in parallel, like ``write``'s part files.
        """
        if files := self._files(day):
            return self._read_files(files, schema)
        if upload_path := self._upload(day):
            return read_split_csv(
                self.spark, upload_path, schema.names if schema else None
            ).rows
        if self.zone == Zone.RAW:
            return self.archive.read(day)
        raise FileNotFoundError(
            f"{self.root} has no complete snapshot of {self.name} for {day}"
        )

    def inventory(self, schema: StructType | None = None) -> DataFrame:
        """Return each snapshot's date, its row count, and whether it is the current snapshot."""
        days = self.dates()
        counts = map_concurrently(
            self.spark, lambda day: self.read(day, schema).count(), days
        )
        rows = [
            (day, count, day == days[-1])
            for day, count in zip(days, counts, strict=True)
        ]
        return create_small_df(
            self.spark, rows, "fecha date, filas bigint, vigente boolean"
        )

    @property
    def _table_folder(self) -> str:
        return f"{self.zone}/{self.system}/{self.name}"

    @property
    def _kept_folder(self) -> str:
        """The backup directory, outside the zones so table scans never find replaced snapshots."""
        return f"{self.root}/{folders.RERUNS_DIR}/{self._table_folder}"

    def _runs(self, day: date) -> list[str]:
        return [
            name
            for name in folders.list_children(self.spark, self.folder(day))
            if name.isdigit()
        ]

    def _dated_folders(self) -> list[date]:
        names = folders.list_children(self.spark, f"{self.root}/{self._table_folder}")
        return [
            date.fromisoformat(n) for n in names if re.fullmatch(r"\d{4}-\d\d-\d\d", n)
        ]

    def _files(self, day: date) -> list[str]:
        """Return the input paths of a snapshot written by this library, or an empty list."""
        if self.zone == Zone.TYPED:
            return [folder] if (folder := self.location(day)) else []
        names = list_committed_files(self.spark, self.root, self.folder(day))
        return [
            f"{self.folder(day)}/{name}"
            for name in names or ()
            if name != self._upload_name
        ]

    @property
    def _upload_name(self) -> str:
        return f"{self.name}.csv"

    def _upload(self, day: date) -> str | None:
        """Return the upload's path, if any. A single file is atomic and needs no success marker."""
        path = f"{self.folder(day)}/{self._upload_name}"
        return (
            path if self.zone == Zone.RAW and folders.exists(self.spark, path) else None
        )

    def _read_files(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if self.zone == Zone.RAW:
            return read_csv(self.spark, paths, schema.names if schema else None)
        return self.spark.read.load(paths, "parquet", schema)


def list_raw_tables(spark: SparkSession, root: str) -> list[LakeTable]:
    """Return every table that has a directory in the lake's raw zone."""
    return [
        LakeTable(spark, root, system, name)
        for system in folders.list_children(spark, f"{root}/{Zone.RAW}")
        for name in folders.list_children(spark, f"{root}/{Zone.RAW}/{system}")
    ]
