"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain converges in a logarithmic number of iterations. Each step
is an aggregation and a join, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from taxiway.functions.numbers import to_wide_decimal
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each row of the single-column DataFrame ``nodes``."""
    components = connected_components(edges)
    sizes = components.groupBy("component").agg((count("*") + 1).alias("size"))
    labeled_nodes = nodes.toDF("node").join(components, "node", "left")
    labeled_nodes = labeled_nodes.withColumn("component", coalesce("component", "node"))
    return skew_join(labeled_nodes, sizes, "component", "left").fillna(1, ["size"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node ID in its component, as ``(node, component)``.

    ``edges`` must have two integer columns. The smallest node of each component is omitted.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    current = _stage_edges(oriented_edges.filter(col("high") != col("low")))
    converged = current.metrics["edges"] == 0
    while not converged:
        updated = _stage_edges(_small_star(_large_star(current.rows)))
        converged = updated.metrics == current.metrics
        current.discard()
        current = updated
    return current.rows.toDF("node", "component")


def _stage_edges(edges: DataFrame) -> Staged:
    """Deduplicate and stage the edges, recording their count and the sum of their endpoints.

    Steps can only decrease an edge's endpoints, so an unchanged count and sum mean convergence.
    """
    return Staged(
        edges.distinct(),
        edges=count("*"),
        ends=F.sum(to_wide_decimal("high") + to_wide_decimal("low")),
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return skew_join(edges, _find_min_neighbours(edges), "high").select(
        new_high.alias("high"), col("lowest").alias("low")
    )
