"""Weighted PageRank on the graph in which the members of each group form a clique.

The edge list is never materialized. Within a group, a member's inflow is the group's total outflow
minus its own, so an iteration processes one row per membership regardless of group size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged, materialize

STEPS_PER_STAGE = 4


def group_pagerank(
    nodes: DataFrame,
    memberships: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``(node, strength, score)`` after ``iterations`` synchronous PageRank updates.

    Scores start uniform. ``nodes`` must be unique on ``node``. ``memberships`` has one row per
    ``group`` and ``node`` in ``nodes``, with the group's ``weight``; a group is expected to come
    from one source row, such as a document. ``strength`` is the node's weighted degree.
    """
    group_window = Window.partitionBy("group")
    memberships = materialize(
        memberships.withColumn("others", count("*").over(group_window) - 1).filter(
            col("others") > 0
        )
    )
    strength = F.sum(col("weight") * col("others")).alias("strength")
    graph = Staged(
        nodes.join(memberships.groupBy("node").agg(strength), "node", "left").fillna(
            0, ["strength"]
        ),
        nodes=count("*"),
        isolated=count_if(col("strength") == 0),
    )
    node_count = max(graph.metrics["nodes"], 1)

    # Isolated nodes receive only the base score common to all nodes, so track it as a scalar.
    base_score = 1 / node_count
    scores = graph.rows.filter(col("strength") > 0).withColumn("score", lit(base_score))
    outflow = (col("score") / col("strength")).alias("outflow")
    inflow = col("weight") * (F.sum("outflow").over(group_window) - col("outflow"))
    checkpoint = None
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * base_score * graph.metrics["isolated"]
        ) / node_count
        scores = (
            skew_join(memberships, scores.select("node", outflow), "node")
            .withColumn("inflow", inflow)
            .groupBy("node")
            .agg(strength, (base_score + damping * F.sum("inflow")).alias("score"))
        )
        if iteration % STEPS_PER_STAGE == 0:
            previous_checkpoint = checkpoint
            checkpoint = Staged(scores)
            scores = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
    return graph.rows.join(scores.select("node", "score"), "node", "left").fillna(
        base_score, ["score"]
    )
