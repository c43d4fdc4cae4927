"""Join helpers for skewed keys and for looking up a few keys in a large sorted table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    equal_null,
    isnotnull,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from taxiway.functions.columns import all_of, any_of

KEY_RANGES = 32

# A hash table of this many keys takes a few megabytes.
MAX_BROADCAST_KEYS = 100_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but let Spark split a hot key over many tasks.

    Adaptive query execution (AQE) splits a skewed join partition only when both inputs come
    directly from the join's own shuffles and no downstream operator relies on their partitioning.
    A ``groupBy`` on the same key, before or after the join, silently disables the optimization.
    This function rewrites the join condition so that no such operator shares its partitioning.
    Null keys still never match, and Spark still broadcasts an input that it finds to be small.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    key_aliases = {
        name: f"_other_{name}" for name in ([on] if isinstance(on, str) else on)
    }

    def keys_equal(name: str) -> Column:
        if isinstance(left.schema[name].dataType, IntegralType):
            # Bitwise NOT is one-to-one and integral, so Spark keeps its fast path for integer keys.
            return bitwise_not(name) == bitwise_not(key_aliases[name])
        return equal_null(name, key_aliases[name])

    aliased_right = right.filter(
        all_of(map(isnotnull, key_aliases))
    ).withColumnsRenamed(key_aliases)
    return left.join(aliased_right, all_of(map(keys_equal, key_aliases)), how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(keys: DataFrame, num_keys: int) -> DataFrame:
    """Hint a broadcast join if there are few ``keys``, and a sort-merge join otherwise.

    Spark estimates a column's size as a fraction of the compressed file size, so it can mistake
    millions of keys for a small table. The hash table built on the driver is dozens of times larger.
    """
    return keys.hint("broadcast" if num_keys <= MAX_BROADCAST_KEYS else "merge")


def key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of ``column`` in ``keys``, and few others.

    It consists of a bounded number of literal ranges, which the scan checks against Parquet
    statistics. For a table sorted by that column, data outside the ranges is skipped.
    """
    ranges = (
        keys.select(column)
        .distinct()
        .repartitionByRange(KEY_RANGES, column)
        .groupBy(spark_partition_id())
        .agg(F.min(column), F.max(column))
    )
    return any_of(col(column).between(low, high) for _, low, high in ranges.collect())
