"""Deterministic random sampling based only on a seed, a tag and the row key.

``rand()`` depends on partitioning, so a task retry or a different cluster size could change the
data. Hashing the key gives the same value regardless of partitioning or row order.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from taxiway.functions.columns import first_match
from taxiway.functions.numbers import integer_divide
from taxiway.functions.times import utc_midnight, add_micros
from taxiway.operators.joins import skew_join
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources.dataset import PERIOD_START
from taxiway.sources.scratch import Staged


@dataclass(frozen=True)
class Season:
    """The random seed and the date range for generated flights and incidents."""

    seed: int = 1
    first_day: date = PERIOD_START
    days: int = 61

    def draws(self, table_name: str, *key: str) -> "Draws":
        """Return a random value generator for a table, seeded by its ``key`` columns."""
        return Draws(f"{self.seed}/{table_name}", key)

    def instant(self, offset_micros: Column) -> Column:
        """Return the timestamp ``offset_micros`` after midnight UTC on ``first_day``."""
        return add_micros(utc_midnight(lit(self.first_day)), offset_micros)


@dataclass(frozen=True)
class Draws:
    """Random column expressions seeded by ``key``. Different tags give independent values."""

    stream: str
    key: tuple[str, ...]

    def uniform(self, tag: str) -> Column:
        """Sample uniformly from ``[0, 1)``."""
        key_hash = xxhash64(lit(f"{self.stream}/{tag}"), *self.key)
        return shiftrightunsigned(key_hash, 11) / float(1 << 53)

    def chance(self, tag: str, probability: Column | float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.uniform(tag) < probability

    def integer(self, tag: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return floor(self.uniform(tag) * (high - low + 1)) + low

    def choice(self, tag: str, values: Sequence[Any]) -> Column:
        """Sample one of ``values`` uniformly."""
        return array(*map(lit, values))[self.integer(tag, 0, len(values) - 1)]

    def weighted(self, tag: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.uniform(tag) * sum(weights.values())
        thresholds = zip(accumulate(weights.values()), weights, strict=True)
        return first_match(
            (sample < threshold, value) for threshold, value in thresholds
        )

    def normal(self, tag: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{tag}/radius")))
        return mean + stddev * radius * cos(math.tau * self.uniform(f"{tag}/angle"))

    def triangular(self, tag: str, low: float, mode: float, high: float) -> Column:
        """Sample from a triangular distribution between ``low`` and ``high`` peaking at ``mode``."""
        sample, span = self.uniform(tag), high - low
        return when(
            sample < (mode - low) / span, low + sqrt(sample * span * (mode - low))
        ).otherwise(high - sqrt((1 - sample) * span * (high - mode)))

    def distinct_slots(
        self, tag: str, count: Column, start: Column | int, stop: Column | int
    ) -> Column:
        """Sample ``count`` distinct integers from ``[start, stop)``, or all if there are fewer.

        Values are spaced by a random stride, modulo the range size. The stride is bounded so the
        sequence never completes a full cycle, which rules out duplicates without resampling.
        """
        range_size = lit(stop) - start
        sample_size = least(count, range_size)
        stride = self.integer(
            f"{tag}/stride",
            1,
            integer_divide(range_size, greatest(sample_size, lit(1))),
        )
        first_offset = self.integer(f"{tag}/first", 0, range_size - 1)
        offsets = sequence(
            first_offset, first_offset + (sample_size - 1) * stride, stride
        )
        return when(
            sample_size > 0,
            transform(offsets, lambda offset: offset % range_size + start),
        )


class SamplingPool:
    """Rows to sample from, with a zero-based ``slot`` index. Rows matching ``leading`` go first."""

    def __init__(self, rows: DataFrame, key: str, leading: Column | None = None):
        is_trailing = lit(True) if leading is None else ~leading.eqNullSafe(True)
        ordered_groups = OrderedGroups.of(
            rows.withColumns({"_pool": lit(0), "_later": is_trailing}),
            "_pool",
            ["_later", key],
        )
        indexed_df = ordered_groups.with_running_sum(slot=lit(1)).rows
        staged = Staged(indexed_df, size=F.count("*"), leading=count_if(~col("_later")))
        self.rows = staged.rows.withColumn("slot", col("slot") - 1).drop(
            "_pool", "_later"
        )
        self.size: int = staged.metrics["size"]
        self.leading: int = staged.metrics["leading"]

    def pick(self, rows: DataFrame, slot: Column) -> DataFrame:
        """Join each row to the pool row at index ``slot``. The pool may be arbitrarily large."""
        return skew_join(rows.withColumn("slot", slot), self.rows, "slot").drop("slot")

    def pick_any(self, rows: DataFrame, draws: Draws, tag: str) -> DataFrame:
        """Join each row to a uniformly sampled pool row."""
        return self.pick(rows, draws.integer(tag, 0, self.size - 1))
