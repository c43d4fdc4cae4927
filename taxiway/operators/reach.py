"""Multi-source shortest paths, by hop count, in a graph composed of paths.

Each ``line`` is a path, such as an aircraft's successive flights. Breadth-first search would need
one iteration per hop. Here each path also gets jump edges of increasing length, as in a skip list,
so a long path is traversed in a logarithmic number of iterations with about five edges per node.

Every node belongs to a day, and no edge goes back in time. Edges and labels are stored sorted by
day, so an iteration scans only the days that its frontier is on or can reach.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from taxiway.functions.columns import any_of
from taxiway.operators.frames import union_all
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged, materialize

# Maps each jump length to its stride, the interval between the positions where such jumps start.
JUMP_STRIDES = {
    1: 1,
    2: 1,
    3: 1,
    **{4**power: 4 ** (power - 1) for power in range(1, 9)},
}

# Each iteration stores only the labels it improved. Above this count, the deltas are compacted.
MAX_PIECES = 16


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, steps, source)`` for each reachable node, breaking ties by lowest source.

    ``edges`` has one row per edge: ``line``, ``position``, ``start`` and ``end``, plus the numeric
    ``start_day`` and ``end_day``. A line's edges must have consecutive positions, each start where
    the previous one ends, and fit in one task. ``sources`` has ``node``, ``day`` and ``source``.
    """
    with Staged(_build_jump_edges(edges).orderBy("day")) as jump_edges:
        # Safe to collect: there is at most one row per calendar day.
        max_end_day = dict(jump_edges.groupBy("day").agg(F.max("end_day")).collect())
        frontier = _stage_labels(
            _min_label_per_node(
                sources.select("day", "node", _label_struct(lit(0), col("source")))
            )
        )
        label_deltas = [frontier.rows]
        next_label = _label_struct(
            col("label.steps") + col("length"), col("label.source")
        )
        not_improved = (col("node") == col("known")) & (
            col("label") >= col("known_label")
        )
        while frontier_days := max_end_day.keys() & frontier.metrics["days"]:
            if len(label_deltas) > MAX_PIECES:
                label_deltas = [
                    materialize(
                        _min_label_per_node(union_all(label_deltas)).orderBy("day")
                    )
                ]
            reachable_days = {
                end_day
                for day in frontier_days
                for end_day in range(day, max_end_day[day] + 1)
            }
            known_labels = _filter_by_days(
                union_all(label_deltas), reachable_days
            ).toDF("known", "known_label")
            frontier_edges = skew_join(
                _filter_by_days(jump_edges, frontier_days),
                frontier.rows.drop("day"),
                "node",
            )
            candidates = _min_label_per_node(
                frontier_edges.select("end_day", "end", next_label).toDF(
                    "day", "node", "label"
                )
            )
            frontier = _stage_labels(
                candidates.join(known_labels, not_improved, "anti")
            )
            label_deltas.append(frontier.rows)
    return _min_label_per_node(union_all(label_deltas)).select("node", "label.*")


def _filter_by_days(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter to ``days`` and drop ``day``. Consecutive days become ranges for predicate pushdown."""
    range_starts = sorted(day for day in days if day - 1 not in days)
    range_ends = sorted(day for day in days if day + 1 not in days)
    return df.filter(any_of(map(col("day").between, range_starts, range_ends))).drop(
        "day"
    )


def _build_jump_edges(edges: DataFrame) -> DataFrame:
    line_window = Window.partitionBy("line").orderBy("position")

    def build_jump(length: int, stride: int) -> Column:
        target = lead(struct("end", "end_day"), length - 1).over(line_window)
        return when(col("position") % stride == 0, target).withField(
            "length", lit(length)
        )

    return (
        edges.withColumn(
            "jumps", array(*(build_jump(*item) for item in JUMP_STRIDES.items()))
        )
        .select(
            col("start_day").alias("day"), col("start").alias("node"), inline("jumps")
        )
        .filter(isnotnull("end"))
        .groupBy("day", "node", "end_day", "end")
        .agg(F.min("length").alias("length"))
    )


def _label_struct(steps: Column, source: Column) -> Column:
    return struct(steps.alias("steps"), source.alias("source")).alias("label")


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("day", "node").agg(F.min("label").alias("label"))


def _stage_labels(labels: DataFrame) -> Staged:
    return Staged(labels.sortWithinPartitions("day"), days=collect_set("day"))
