"""Resource co-failure graph analysis: frequent pairs, connected components and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, size

from taxiway.functions.incidents import affected_resource_ids, severity_weight
from taxiway.operators.components import with_components
from taxiway.operators.cooccurrence import find_frequent_pairs
from taxiway.operators.joins import skew_join
from taxiway.operators.pagerank import group_pagerank
from taxiway.sources.dataset import read_table, read_tables
from taxiway.sources.scratch import Staged, materialize
from taxiway.transforms.documents import deduplicate_documents

MIN_SHARED_INCIDENTS = 3


def _get_resource_sets(incidents: DataFrame) -> DataFrame:
    resource_sets = incidents.select(
        "id", affected_resource_ids().alias("items"), severity_weight().alias("weight")
    )
    return deduplicate_documents(resource_sets).withColumnRenamed("id", "set_id")


def _get_resource_nodes(resources: DataFrame) -> DataFrame:
    return resources.select(col("id").alias("node")).distinct()


def find_cofailure_pairs(
    incidents: DataFrame, min_shared: int = MIN_SHARED_INCIDENTS
) -> DataFrame:
    """Find resource pairs sharing at least ``min_shared`` incidents, with Jaccard and lift."""
    resource_sets = Staged(
        _get_resource_sets(incidents), nonempty=count_if(size("items") > 0)
    )
    incident_counts = (
        resource_sets.rows.select(explode("items").alias("item"))
        .groupBy("item")
        .count()
    )
    pairs = find_frequent_pairs(resource_sets.rows, min_shared)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, incident_counts.toDF(side, f"incidencias_{side}"), side
        )
    count_ab = col("together")
    count_a = col("incidencias_a")
    count_b = col("incidencias_b")
    return pairs.select(
        col("a").alias("recurso_a"),
        col("b").alias("recurso_b"),
        count_ab.alias("juntas"),
        count_a,
        count_b,
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
        (
            count_ab
            * float(resource_sets.metrics["nonempty"])
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def find_failure_clusters(
    incidents: DataFrame, resources: DataFrame, min_shared: int = MIN_SHARED_INCIDENTS
) -> DataFrame:
    """Return each known resource's connected component and degree in the co-failure graph.

    The edges are the pairs of known resources that ``find_cofailure_pairs`` would return.
    """
    nodes = _get_resource_nodes(resources)
    edges = find_frequent_pairs(
        materialize(_get_resource_sets(incidents)), min_shared
    ).select("a", "b")
    for side in ("a", "b"):
        edges = skew_join(edges, nodes.toDF(side), side, "semi")
    edges = materialize(edges)
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        with_components(nodes, edges)
        .join(degrees, "node", "left")
        .fillna(0)
        .toDF("recurso_id", "grupo", "tamano", "vecinos")
    )


def compute_resource_pagerank(incidents: DataFrame, resources: DataFrame) -> DataFrame:
    """Compute PageRank over known resources, weighting edges by shared incident severity."""
    nodes = _get_resource_nodes(resources)
    # Merge incidents that list the same resources into one group and sum their weights.
    groups = (
        _get_resource_sets(incidents.filter(size("afecta_recursos") > 1))
        .groupBy("items")
        .agg(F.min("set_id").alias("group"), F.sum("weight").alias("weight"))
    )
    members = groups.select("group", "weight", explode("items").alias("node"))
    scores = group_pagerank(nodes, skew_join(members, nodes, "node", "semi"))
    return scores.toDF("recurso_id", "peso_total", "puntaje")


def resource_cofailure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource pairs that repeatedly fail in the same incidents, with association scores."""
    return find_cofailure_pairs(read_table(spark, data_dir, "incidencias"))


def resource_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resources by repeated shared incidents so they can be maintained together."""
    return find_failure_clusters(
        *read_tables(spark, data_dir, "incidencias", "recursos")
    )


def resource_criticality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's PageRank centrality in the graph of shared incidents."""
    return compute_resource_pagerank(
        *read_tables(spark, data_dir, "incidencias", "recursos")
    )
