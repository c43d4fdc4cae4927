"""Base classes for streaming jobs: checkpointing, micro-batch handling and output tables."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taxiway.sources.scratch import Staged
from taxiway.sources.stored_table import StoredTable


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in ``work_dir``.

    No watermark is set, so late data is never dropped. Spark may replay the last micro-batch after
    a restart, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, rows: DataFrame, work_dir: str):
        self.spark = rows.sparkSession
        self.work_dir = work_dir
        self._rows = rows

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch to the output tables. ``batch_label`` is stable across replays."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background with a trigger, e.g. ``processingTime="1 minute"``."""
        writer = self._rows.writeStream.outputMode(self.output_mode)
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self._handle(batch_df, f"batch-{batch_id}")
            )
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop the query and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_label: str) -> None:
        """Materialize the micro-batch before calling ``apply``, so it is read and parsed once."""
        with Staged(batch_df) as staged_df:
            self.apply(staged_df, batch_label)


class StoredAggregate(StreamJob):
    """A streaming aggregation that upserts updated groups into a single table."""

    output_mode = "update"

    def __init__(
        self, aggregated_df: DataFrame, work_dir: str, table_name: str, key: list[str]
    ):
        super().__init__(aggregated_df, work_dir)
        self.table = StoredTable(
            self.spark, f"{work_dir}/{table_name}", aggregated_df.schema, key
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        # Don't skip a replayed batch based on its label: Spark only commits the state store when
        # the batch is evaluated. Upserting the same groups again is idempotent.
        self.table.upsert(batch_df)

    def _handle(self, batch_df: DataFrame, batch_label: str) -> None:
        self.apply(batch_df, batch_label)

    def result(self) -> DataFrame:
        return self.table.read()
