"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from taxiway.incremental.progress import (
    get_lineage_table,
    get_quarantine_table,
    select_rows_to_upsert,
)
from taxiway.schemas import TABLES, Table
from taxiway.session import run_concurrently
from taxiway.sources.dataset import BYTES_PER_BATCH, stream_table
from taxiway.sources.scratch import new_folder
from taxiway.streaming.job import StreamJob
from taxiway.transforms.deliveries import (
    select_accepted,
    validate_lines,
    select_rejected,
)


class FileLoad(StreamJob):
    """Load and deduplicate lines by key, keeping the first in delivery order even if it is late."""

    def __init__(self, lines: DataFrame, table: Table, work_dir: str):
        super().__init__(validate_lines(lines, table), work_dir)
        self.table = get_lineage_table(self.spark, work_dir, table)
        self.quarantine = get_quarantine_table(self.spark, work_dir)

    def apply(self, batch: DataFrame, label: str) -> None:
        changes = select_rows_to_upsert(
            self.table, select_accepted(batch), last_wins=False
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(select_rejected(batch), label),
            lambda: self.table.upsert(changes, label),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("fecha_entrega")


def stream_baggage_file_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Ingest baggage files as they arrive, validating each line and deduplicating by bag tag."""
    lines = stream_table(spark, data_dir, "archivo_linea", batch_bytes)
    return FileLoad(
        lines, TABLES["equipaje"], work_dir or new_folder(spark, "stream")
    ).catch_up()
