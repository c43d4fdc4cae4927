"""Skew-resistant lags and running totals within groups of any size.

A window partitioned by a key sorts each key's rows in one task, so the busiest aircraft, account
or radar dominates the run time. Here rows are first range-partitioned by ``(key, order)`` into
evenly sized blocks. Windows run within a block, and a key that spans blocks gets one carry-over
value per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from taxiway.sources.scratch import Staged

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key``, with an ``order`` that has no ties within a group."""

    blocks: DataFrame
    key: str
    order: tuple[str, ...]
    # The keys that may span blocks, at most one per block; None if there is only one block.
    spanning_keys: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Self:
        """Range-partition ``df`` into blocks, materialized because range boundaries are sampled."""
        partitioned = df.repartitionByRange(key, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        staged = Staged(partitioned, last_block=F.max(BLOCK_COLUMN))
        spanning_keys = None
        if staged.metrics["last_block"]:
            spanning_keys = (
                staged.rows.groupBy(BLOCK_COLUMN).agg(F.max(key).alias(key)).select(key)
            )
        return cls(staged.rows, key, tuple(order), spanning_keys)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the block ID."""
        return self.blocks.drop(BLOCK_COLUMN)

    @property
    def within_block(self) -> WindowSpec:
        """An ordered window partitioned by key and block."""
        return Window.partitionBy(self.key, BLOCK_COLUMN).orderBy(*self.order)

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous``, a struct of the prior row's order columns and ``columns``, or null."""
        row_struct = struct(*self.order, *columns)
        return self._extend(
            {"previous": row_struct},
            lambda value: lag(value).over(self.within_block),
            F.max,
            coalesce,
        )

    def with_running_sum(self, **amounts: Column) -> Self:
        """Add each non-null amount's running sum within the group, including the current row."""
        running_window = self.within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._extend(
            amounts,
            lambda value: F.sum(value).over(running_window),
            F.sum,
            lambda block_sum, carry_over: block_sum + coalesce(carry_over, lit(0)),
        )

    def with_max_before(self, **values: Column) -> Self:
        """Add the maximum of each value over the group's preceding rows; null on the first row."""
        preceding_window = self.within_block.rowsBetween(Window.unboundedPreceding, -1)
        return self._extend(
            values, lambda value: F.max(value).over(preceding_window), F.max, greatest
        )

    def with_run_number(self, continues_run: Column) -> Self:
        """Add ``run``, which increments at each row where ``continues_run`` is false or null."""
        return self.with_running_sum(run=when(continues_run, 0).otherwise(1))

    def _extend(
        self,
        values: dict[str, Column],
        window_fn: Callable[[Column], Column],
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> Self:
        df = self.blocks.withColumns(
            {name: window_fn(value) for name, value in values.items()}
        )
        if self.spanning_keys is not None:
            df = (
                df.join(
                    broadcast(self._carried(values, agg_fn)),
                    [self.key, BLOCK_COLUMN],
                    "left",
                )
                .withColumns(
                    {
                        name: combine_fn(col(name), col("_carried")[name])
                        for name in values
                    }
                )
                .drop("_carried")
            )
        return replace(self, blocks=df)

    def _carried(
        self, values: dict[str, Column], agg_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Compute each spanning key's carry-over from earlier blocks: at most two rows per block."""
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = struct(
            *(agg_fn(col(name)).over(preceding_window).alias(name) for name in values)
        )
        return (
            self.blocks.join(broadcast(self.spanning_keys), self.key, "semi")
            .groupBy(self.key, BLOCK_COLUMN)
            .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
            .select(self.key, BLOCK_COLUMN, carry_over.alias("_carried"))
        )
