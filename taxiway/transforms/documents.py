"""Flatten the three document collections into five relational tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    replace,
    when,
    zeroifnull,
)

from taxiway import labels
from taxiway.functions.columns import all_of, empty_to_null
from taxiway.functions.incidents import (
    FLIGHT_IDS,
    RESOURCE_IDS,
    affected_resource_ids,
    delayed_flight_ids,
)
from taxiway.functions.times import utc_date
from taxiway.operators.frames import union_all
from taxiway.operators.joins import skew_join
from taxiway.schemas import ASSIGNMENTS, COLLECTIONS, RESOURCES, TABLES, Collection
from taxiway.sources.dataset import read_table
from taxiway.transforms.conform import with_parsed_times

RESOURCE_LINKS = "incidencia_afecta_recurso"
FLIGHT_LINKS = "incidencia_retrasa_vuelo"


def has_required_fields(collection: Collection) -> Column:
    """Check that all required fields of a document are non-null."""
    return all_of(map(isnotnull, collection.required))


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by id. Re-imports create exact duplicates, so any one can be kept."""
    return documents.dropDuplicates(["id"])


def with_incident_times(incidents: DataFrame) -> DataFrame:
    """Parse the report and closing times as timestamps. Invalid values become null."""
    return with_parsed_times(incidents, "fecha_reporte", "fecha_cierre")


def get_reported_incidents(incidents: DataFrame) -> DataFrame:
    """Return deduplicated incidents that have a valid report time, with timestamps parsed."""
    return deduplicate_documents(
        with_incident_times(incidents).filter(isnotnull("fecha_reporte"))
    )


def filter_reported_between(
    incidents: DataFrame, after: Column, until: Column | None = None
) -> DataFrame:
    """Return incidents reported in the interval ``(after, until]``, with timestamps parsed.

    A timestamp string starts with a date within one day of its UTC date. A coarse filter on that
    prefix can be pushed down to the scan, which skips most of the history without parsing it.
    """
    reported_at = col("fecha_reporte")
    if ("fecha_reporte", "string") in incidents.dtypes:
        incidents = incidents.filter(
            reported_at >= date_sub(utc_date(after), 1).cast("string")
        )
        if until is not None:
            incidents = incidents.filter(
                reported_at < date_add(utc_date(until), 2).cast("string")
            )
    recent_df = with_incident_times(incidents).filter(reported_at > after)
    return recent_df if until is None else recent_df.filter(reported_at <= until)


def resource_rows(resources: DataFrame) -> DataFrame:
    """Flatten each resource into one row. Columns of the other resource type are null."""
    return resources.select(
        "id", "nombre_tecnico_locacion", "tipo", "manga.*", "radar.*"
    )


def incident_rows(incidents: DataFrame) -> DataFrame:
    """Select each incident's scalar fields. An empty closing time (still open) becomes null."""
    scalar_df = incidents.select(*TABLES["incidencia"].columns)
    if ("fecha_cierre", "string") not in scalar_df.dtypes:
        return scalar_df
    return scalar_df.withColumn("fecha_cierre", empty_to_null("fecha_cierre"))


def replace_description_commas(incidents: DataFrame) -> DataFrame:
    """Replace commas in the description with semicolons, for CSV readers without quote support."""
    return incidents.withColumn(
        "descripcion", replace("descripcion", lit(","), lit(";"))
    )


def resource_links(incidents: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Explode resource ids into rows. With ``distinct``, deduplicate within each document."""
    return _links(
        incidents, affected_resource_ids() if distinct else RESOURCE_IDS, "id_recurso"
    )


def flight_links(incidents: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Explode flight ids into rows. With ``distinct``, deduplicate within each document."""
    return _links(
        incidents, delayed_flight_ids() if distinct else FLIGHT_IDS, "id_vuelo"
    )


def assignment_rows(assignments: DataFrame) -> DataFrame:
    """Select the assignment fields under their relational column names."""
    return assignments.select(
        col("vuelo_id").alias("id_vuelo"), col("recurso_id").alias("id_recurso")
    )


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Return the distinct (flight, resource) pairs, dropping those with a null id."""
    return assignment_rows(
        assignments.filter(has_required_fields(ASSIGNMENTS))
    ).distinct()


def get_bridge_assignments(assignments: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the distinct pairs of flight and known jet bridge, with the bridge's ``clase_max``."""
    bridges = resources.filter(col("tipo") == labels.JET_BRIDGE)
    bridge_classes = bridges.select(
        col("id").alias("id_recurso"), "manga.clase_max"
    ).distinct()
    return skew_join(deduplicate_assignments(assignments), bridge_classes, "id_recurso")


def _links(incidents: DataFrame, ids: Column | str, output_column: str) -> DataFrame:
    links = incidents.select(
        col("id").alias("id_incidencia"), explode(ids).alias(output_column)
    )
    return links.filter(isnotnull(output_column))


LINK_TABLES = {RESOURCE_LINKS: resource_links, FLIGHT_LINKS: flight_links}


def flatten(
    collection: Collection, documents: DataFrame, *, distinct_links: bool = False
) -> dict[str, DataFrame]:
    """Flatten a collection into tables keyed by name. The first has one row per document."""
    if collection is RESOURCES:
        return {"recurso": resource_rows(documents)}
    if collection is ASSIGNMENTS:
        return {"asignacion": assignment_rows(documents)}
    links = {
        name: build_links(documents, distinct=distinct_links)
        for name, build_links in LINK_TABLES.items()
    }
    return {"incidencia": incident_rows(documents), **links}


def flat_row_counts(collection: Collection) -> dict[str, Column]:
    """Return aggregate expressions for the expected row count of each flattened table.

    Only documents with all required fields are counted.
    """
    if collection is RESOURCES:
        rows_per_document = {"recurso": lit(1)}
    elif collection is ASSIGNMENTS:
        rows_per_document = {"asignacion": lit(1)}
    else:
        id_arrays = {RESOURCE_LINKS: RESOURCE_IDS, FLIGHT_LINKS: FLIGHT_IDS}
        rows_per_document = {
            name: array_size(array_compact(ids)) for name, ids in id_arrays.items()
        }
        rows_per_document["incidencia"] = lit(1)
    is_complete = has_required_fields(collection)
    return {
        name: zeroifnull(F.sum(when(is_complete, count)))
        for name, count in rows_per_document.items()
    }


def flatten_collections(collections: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Flatten several collections, keyed by collection name, into tables keyed by table name."""
    return {
        table: df
        for name, documents in collections.items()
        for table, df in flatten(COLLECTIONS[name], documents).items()
    }


def flatten_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten jet bridge and radar documents into one eight-column table."""
    return resource_rows(read_table(spark, data_dir, "recursos"))


def flatten_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's scalar fields, with free text sanitized for naive CSV readers."""
    return replace_description_commas(
        incident_rows(read_table(spark, data_dir, "incidencias"))
    )


def flatten_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten assignment documents into (flight, resource) rows."""
    return assignment_rows(read_table(spark, data_dir, "asignaciones"))


def explode_incident_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table between incidents and the resources they affect."""
    return resource_links(read_table(spark, data_dir, "incidencias"))


def explode_incident_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table between incidents and the flights they delay."""
    return flight_links(read_table(spark, data_dir, "incidencias"))


def explode_incident_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both incident link tables, labelling each row with its table name."""
    incidents = read_table(spark, data_dir, "incidencias")
    return union_all(
        build_links(incidents)
        .select(lit(name), "*")
        .toDF("tabla", "id_incidencia", "id_destino")
        for name, build_links in LINK_TABLES.items()
    )
