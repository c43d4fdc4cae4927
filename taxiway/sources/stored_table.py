"""A merge-on-read Parquet table updated in atomic, labelled batches.

Each batch is a new subdirectory that becomes visible once Spark writes its success marker. Files
are never rewritten or deleted, so readers never see a partial write and a failed job can be safely
retried. An upsert writes only the changed keys, and superseded rows are filtered out on read. Files
are sorted by key for efficient lookups. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from taxiway.functions.columns import all_of
from taxiway.operators.frames import create_empty_df
from taxiway.operators.joins import key_range_filter
from taxiway.schemas import FLAG, TEXT, make_struct
from taxiway.sources import folders

# Reads slow down as deltas accumulate. Every COMPACTION_INTERVAL batches, compact them if they
# exceed this fraction of the base size, so a few small changes do not rewrite a large table.
COMPACTION_INTERVAL = 50
COMPACTION_THRESHOLD = 0.25

_BATCH_COLUMN = "_batch"
_TOMBSTONE_COLUMN = "_removed"
_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"


class _Batch(NamedTuple):
    number: str
    kind: str
    label: str

    @property
    def folder_name(self) -> str:
        return f"{_BATCH_COLUMN}={'.'.join(self)}"


class StoredTable:
    """A table stored in ``folder``. Writes with an already committed label are skipped.

    ``key`` lists the columns that an upsert matches on. It need not be unique: one key may cover
    multiple rows, such as all the links of an incident.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._seen_complete: set[_Batch] = set()

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [batch.label for batch in self._complete_batches() if batch.label]

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._commit(_FULL, label, self._conform(rows))

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows without checking for duplicate keys."""
        self._commit(_APPEND, label, self._conform(rows))

    def upsert(
        self, rows: DataFrame, label: str = "", retire: DataFrame | None = None
    ) -> None:
        """Insert ``rows`` and delete existing rows whose key appears in ``rows`` or ``retire``."""
        changes_df = self._conform(rows)
        if retire is not None:
            tombstones_df = retire.select(*self.key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(_UPSERT, label, changes_df)

    def compact(self) -> None:
        """Compact the table into one full batch that any Parquet reader can read directly."""
        rows = self.read()
        self.replace(rows.repartitionByRange(*self.key) if self.key else rows)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        If ``near`` is given, prune the scan to key ranges covering its values of the first key
        column. The result contains every matching row but may also contain non-matching rows.
        """
        batches = self._live_batches()
        if not batches:
            return create_empty_df(self.spark, self.schema)
        predicate = lit(True) if near is None else key_range_filter(near, self.key[0])
        rows = self._scan(batches, predicate)
        upsert_batches = [batch for batch in batches[1:] if batch.kind == _UPSERT]
        if upsert_batches:
            changes_df = self._scan(upsert_batches, predicate)
            latest_df = changes_df.groupBy(*self.key).agg(
                F.max(_BATCH_COLUMN).alias("_newest")
            )
            keys_match = all_of(rows[name] == latest_df[name] for name in self.key)
            rows = rows.join(
                latest_df,
                keys_match & (rows[_BATCH_COLUMN] < latest_df["_newest"]),
                "anti",
            )
        return rows.filter(isnull(_TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _commit(self, kind: str, label: str, rows: DataFrame) -> None:
        if label in self.labels():
            return
        batch_number = (
            max((int(batch.number) for batch in self._all_batches()), default=0) + 1
        )
        sorted_df = rows.sortWithinPartitions(*self.key) if self.key else rows
        folders.write_new(
            sorted_df, self._path(_Batch(f"{batch_number:010d}", kind, label))
        )
        if batch_number % COMPACTION_INTERVAL == 0 and self._worth_compacting():
            self.compact()

    def _worth_compacting(self) -> bool:
        base_size, *delta_sizes = (
            folders.get_folder_size(self.spark, self._path(b))
            for b in self._live_batches()
        )
        return sum(delta_sizes) > COMPACTION_THRESHOLD * base_size

    def _scan(self, batches: list[_Batch], predicate: Column) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *make_struct(**{_TOMBSTONE_COLUMN: FLAG, _BATCH_COLUMN: TEXT}),
            ]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batches)).filter(predicate)

    def _path(self, batch: _Batch) -> str:
        return f"{self.folder}/{batch.folder_name}"

    def _all_batches(self) -> list[_Batch]:
        return [
            _Batch(*name.removeprefix(f"{_BATCH_COLUMN}=").split(".", 2))
            for name in folders.list_children(self.spark, self.folder)
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]

    def _complete_batches(self) -> list[_Batch]:
        batches = self._all_batches()
        for batch in set(batches) - self._seen_complete:
            if folders.is_complete(self.spark, self._path(batch)):
                self._seen_complete.add(batch)
        return [batch for batch in batches if batch in self._seen_complete]

    def _live_batches(self) -> list[_Batch]:
        batches = self._complete_batches()
        base_index = max(
            (i for i, batch in enumerate(batches) if batch.kind == _FULL), default=0
        )
        return batches[base_index:]
