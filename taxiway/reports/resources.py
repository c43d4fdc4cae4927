"""Failure rankings for jet bridges and radars, weighted by incident severity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    isnull,
    lit,
)

from taxiway.functions.flights import Mode, duration
from taxiway.functions.incidents import RESOURCE_IDS, is_critical, severity_weight
from taxiway.functions.numbers import to_wide_decimal, percentage, rounded_ratio
from taxiway.functions.times import DAY, MINUTE, add_micros, time_literal
from taxiway.operators.joins import skew_join
from taxiway.sources.dataset import AS_OF, read_tables
from taxiway.transforms.documents import (
    incident_rows,
    filter_reported_between,
    resource_links,
    resource_rows,
    deduplicate_documents,
)

WINDOW_DAYS = 7
TOP = 10


def filter_recent_incidents(
    incidents: DataFrame, days: int, as_of: datetime | None = None
) -> DataFrame:
    """Return incidents reported after ``as_of`` (default now) minus ``days``, with no upper bound."""
    cutoff = add_micros(
        time_literal(as_of) if as_of else current_timestamp(), -days * DAY
    )
    return filter_reported_between(incidents, cutoff)


def rank_failing_resources(
    incidents: DataFrame,
    resources: DataFrame,
    links: DataFrame | None = None,
    *,
    days: int = WINDOW_DAYS,
    as_of: datetime | None = None,
    top: int = TOP,
    mode: Mode = Mode.EXACT,
) -> DataFrame:
    """Return the ``top`` resources by the weighted severity of their recent incidents.

    See ``filter_recent_incidents`` for the time window. ``incidents`` holds either documents, or the
    flat table when its resource ``links`` are given. Duplicate documents count once. A resource
    listed twice in one incident counts twice in lake mode, where links have no key, and once in
    exact mode.
    """
    mode = Mode(mode)
    recent_incidents = filter_recent_incidents(incidents, days, as_of).withColumns(
        {
            "weight": severity_weight(),
            "critical": is_critical().cast("int"),
            "open": isnull("fecha_cierre").cast("int"),
            "repair": duration("fecha_reporte", "fecha_cierre", mode),
        }
    )
    resource_incidents = (
        _resource_hits_from_documents(recent_incidents, mode)
        if links is None
        else _resource_hits_from_links(recent_incidents, links, mode)
    )
    occurrences = col("times")
    resource_stats = resource_incidents.groupBy(col("id_recurso").alias("id")).agg(
        F.sum(occurrences).alias("incidencias_total"),
        F.sum(occurrences * col("weight")).alias("severidad_ponderada"),
        F.sum(occurrences * col("critical")).alias("incidencias_criticas"),
        F.sum(occurrences * col("open")).alias("incidencias_abiertas"),
        F.sum(occurrences * to_wide_decimal("repair")).alias("repair"),
    )
    closed_count = to_wide_decimal(
        col("incidencias_total") - col("incidencias_abiertas")
    )
    return (
        resource_stats.join(deduplicate_documents(resources), "id")
        .select(
            col("id").alias("recurso_id"),
            "tipo",
            "nombre_tecnico_locacion",
            "incidencias_total",
            "severidad_ponderada",
            "incidencias_criticas",
            "incidencias_abiertas",
            percentage("incidencias_abiertas", "incidencias_total").alias(
                "pct_abiertas"
            ),
            rounded_ratio("repair", closed_count * MINUTE, places=1).alias(
                "tpr_minutos_promedio"
            ),
        )
        .orderBy(desc("severidad_ponderada"), desc("incidencias_total"), "recurso_id")
        .limit(top)
    )


def _resource_hits_from_documents(documents: DataFrame, mode: Mode) -> DataFrame:
    resource_ids = (
        col(RESOURCE_IDS) if mode is Mode.LAKE else array_distinct(RESOURCE_IDS)
    )
    return deduplicate_documents(documents).select(
        "*", explode(resource_ids).alias("id_recurso"), lit(1).alias("times")
    )


def _resource_hits_from_links(
    incidents: DataFrame, links: DataFrame, mode: Mode
) -> DataFrame:
    """Count the links per incident and resource, correcting for duplicate documents.

    Flattening repeats a document's links for each copy, so lake mode divides by the copy count.
    """
    copy_counts = incidents.groupBy(
        col("id").alias("id_incidencia"), "weight", "critical", "open", "repair"
    ).agg(count("*").alias("copies"))
    occurrences = ceil(count("*") / col("copies")) if mode is Mode.LAKE else lit(1)
    return (
        skew_join(links, copy_counts, "id_incidencia")
        .groupBy(*copy_counts.columns, "id_recurso")
        .agg(occurrences.alias("times"))
    )


def resource_failure_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = WINDOW_DAYS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rank the top ten resources by recent incident severity, with open share and repair time."""
    incidents, resources = read_tables(spark, data_dir, "incidencias", "recursos")
    return rank_failing_resources(incidents, resources, days=days, as_of=as_of)


def resource_failure_ranking_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = WINDOW_DAYS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rank resources using the flattened lake tables, with repair time in whole minutes."""
    incidents, resources = read_tables(spark, data_dir, "incidencias", "recursos")
    return rank_failing_resources(
        incident_rows(incidents),
        resource_rows(resources),
        resource_links(incidents),
        days=days,
        as_of=as_of,
        mode=Mode.LAKE,
    )
