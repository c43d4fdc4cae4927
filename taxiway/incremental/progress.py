"""Track the data already applied to a stored table so that reruns are idempotent."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from taxiway.operators.frames import first_per_key, last_per_key
from taxiway.schemas import Table
from taxiway.sources.dataset import DELIVERED_LINES
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.deliveries import DELIVERY_ORDER, LINE_KEY, QUARANTINE_SCHEMA

# Label for a table's initial load.
BASE_LABEL = "base"


class OutOfOrderError(ValueError):
    """Raised when a date arrives after a later date has already been applied."""


def get_applied_dates(table: StoredTable) -> list[date]:
    """Return the dates applied to a date-labelled table, in the order they were applied."""
    return [
        date.fromisoformat(label) for label in table.labels() if label != BASE_LABEL
    ]


def get_pending_dates(
    table: StoredTable, available_dates: Iterable[date]
) -> list[date]:
    """Return the unapplied dates, oldest first, for a table that must be loaded in order."""
    applied = get_applied_dates(table)
    pending = sorted(set(available_dates) - set(applied))
    if pending and applied and pending[0] < max(applied):
        raise OutOfOrderError(
            f"{table.folder} holds {max(applied)}; rebuild it to add {pending[0]}"
        )
    return pending


def get_lineage_table(spark: SparkSession, work_dir: str, table: Table) -> StoredTable:
    """Return a keyed table with lineage columns identifying each row's source line, if any."""
    schema = StructType(
        [*table.schema, *(DELIVERED_LINES[name] for name in DELIVERY_ORDER)]
    )
    return StoredTable(spark, f"{work_dir}/{table.name}", schema, table.key)


def get_quarantine_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Return the table of rejected lines, keyed by file and line."""
    return StoredTable(spark, f"{work_dir}/cuarentena", QUARANTINE_SCHEMA, LINE_KEY)


def with_empty_lineage(df: DataFrame) -> DataFrame:
    """Add null lineage columns (see ``get_lineage_table``) to rows that have no source line."""
    return df.withColumns(dict.fromkeys(DELIVERY_ORDER, lit(None)))


def select_rows_to_upsert(
    table: StoredTable, df: DataFrame, *, last_wins: bool
) -> DataFrame:
    """Return the delivered rows to upsert into a lineage table, deduplicated by key.

    Incoming and stored rows are compared by delivery order rather than arrival time, so late or
    duplicate files are safe. ``df`` is read several times and should be materialized first.
    """
    deduplicate = last_per_key if last_wins else first_per_key
    position = struct(*DELIVERY_ORDER)
    stored_position = col("stored_place")
    stored_df = table.read(near=df).filter(isnotnull("archivo"))
    supersedes_stored = (
        position > stored_position if last_wins else position < stored_position
    )
    return (
        deduplicate(df, table.key, DELIVERY_ORDER)
        .join(
            stored_df.select(*table.key, position.alias("stored_place")),
            table.key,
            "left",
        )
        .filter(stored_position.isNull() | supersedes_stored)
        .drop("stored_place")
    )
