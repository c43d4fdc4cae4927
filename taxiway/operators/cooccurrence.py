"""Exact co-occurrence counts for item pairs that appear together in several sets.

Short sets are exploded into pairs directly, a bounded number per item. Long sets are pruned first
by prefix filtering (Chaudhuri et al., ICDE 2006): two items that share ``min_count`` sets must
share one that is not among either item's ``min_count - 1`` longest. Those longest memberships (the
suffix) therefore generate no candidate pairs; they are only looked up for existing candidates. As
a result, one airport-wide incident has linear rather than quadratic cost and is still fully counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
)

from taxiway.functions.numbers import integer_divide
from taxiway.operators.frames import union_all
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import materialize

CHUNK_SIZE = 64


def find_frequent_pairs(
    sets: DataFrame, min_count: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return pairs ``(a, b, together)`` with ``a < b`` that occur in at least ``min_count`` sets.

    ``sets`` must have a unique ``set_id`` and ``items``, an ascending array without duplicates.
    """
    is_short = size("items") <= chunk_size
    candidates = _explode_pairs(sets.filter(is_short), "items", "items")
    long_sets = sets.filter(~is_short)
    if not long_sets.isEmpty():
        candidates = _add_long_sets(candidates, long_sets, min_count, chunk_size)
    return _sum_pair_counts(candidates).filter(col("together") >= min_count)


def _explode_pairs(df: DataFrame, lower_col: str, upper_col: str) -> DataFrame:
    return (
        df.select(explode(lower_col).alias("a"), upper_col)
        .select("a", explode(upper_col).alias("b"), lit(1).alias("together"))
        .filter(col("a") < col("b"))
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _add_long_sets(
    short_pairs: DataFrame, long_sets: DataFrame, min_count: int, chunk_size: int
) -> DataFrame:
    members = long_sets.select(
        "set_id",
        size("items").alias("length"),
        posexplode("items").alias("position", "item"),
    )
    length_window = Window.partitionBy("item").orderBy(desc("length"), "set_id")
    suffix_members = materialize(
        members.withColumn("rank", row_number().over(length_window))
        .filter(col("rank") < min_count)
        .select("set_id", "item")
    )
    prefix_members = members.join(suffix_members, ["set_id", "item"], "anti")
    candidates = materialize(
        _sum_pair_counts(
            short_pairs.unionByName(_generate_tiled_pairs(prefix_members, chunk_size))
        )
    )

    def match_suffix(
        suffix_col: str, other_col: str, other_members: DataFrame
    ) -> DataFrame:
        candidate_sets = skew_join(
            candidates, suffix_members.withColumnRenamed("item", suffix_col), suffix_col
        )
        other_sets = other_members.withColumnRenamed("item", other_col)
        return candidate_sets.join(other_sets, ["set_id", other_col], "semi").select(
            "a", "b", lit(1).alias("together")
        )

    return union_all(
        [
            candidates,
            match_suffix("a", "b", members),
            match_suffix("b", "a", prefix_members),
        ]
    )


def _generate_tiled_pairs(members: DataFrame, chunk_size: int) -> DataFrame:
    """Generate pairs by self-joining chunks, so one set's pairs are spread over many tasks."""
    chunks = members.groupBy(
        "set_id",
        integer_divide("position", chunk_size).alias("chunk"),
        integer_divide("length", chunk_size).alias("last_chunk"),
    ).agg(collect_list("item").alias("items"))
    lower_chunks = chunks.select(
        "set_id",
        col("chunk").alias("row"),
        explode(sequence("chunk", "last_chunk")).alias("column"),
        col("items").alias("lower"),
    )
    upper_chunks = chunks.select(
        "set_id",
        explode(sequence(lit(0), "chunk")).alias("row"),
        col("chunk").alias("column"),
        col("items").alias("upper"),
    )
    tiles = lower_chunks.join(upper_chunks.hint("merge"), ["set_id", "row", "column"])
    return _explode_pairs(tiles, "lower", "upper")
