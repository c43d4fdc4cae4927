"""Drill-down queries for auditing or disputing the report metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    zeroifnull,
)

from taxiway import labels
from taxiway.functions.columns import first_match
from taxiway.functions.flights import delay, is_active, is_travelling
from taxiway.functions.incidents import affected_resource_ids, severity_weight
from taxiway.functions.numbers import to_amount
from taxiway.functions.times import MINUTE, elapsed_micros
from taxiway.operators.joins import skew_join
from taxiway.reports.fees import FEE_TABLES, with_category, with_fee
from taxiway.reports.resources import WINDOW_DAYS, filter_recent_incidents
from taxiway.sources.dataset import AS_OF, read_tables
from taxiway.transforms.documents import flight_links, deduplicate_documents
from taxiway.transforms.flights import get_traveled_tickets, select_flight_columns


def recent_resource_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = WINDOW_DAYS,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Return the (known resource, recent incident) pairs that the resource ranking aggregates."""
    incidents, resources = read_tables(spark, data_dir, "incidencias", "recursos")
    resource_incidents = deduplicate_documents(
        filter_recent_incidents(incidents, days, as_of)
    ).select(
        explode(affected_resource_ids()).alias("recurso_id"),
        col("id").alias("id_incidencia"),
        "tipo_incidencia",
        severity_weight().alias("peso"),
        "fecha_reporte",
        (elapsed_micros("fecha_reporte", "fecha_cierre") / MINUTE).alias(
            "minutos_reparacion"
        ),
    )
    resource_names = resources.select(
        col("id").alias("recurso_id"), "nombre_tecnico_locacion"
    ).distinct()
    return skew_join(resource_incidents, resource_names, "recurso_id")


def fuel_affected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight affected by fuel shortages, with its incident count and delay."""
    incidents, flights = read_tables(spark, data_dir, "incidencias", "vuelo")
    shortage_counts = (
        flight_links(incidents.filter(col("tipo_incidencia") == labels.FUEL_SHORTAGE))
        .groupBy("id_vuelo")
        .agg(count_distinct("id_incidencia").alias("incidencias_combustible"))
    )
    delay_minutes = (delay() / MINUTE).alias("retraso_min")
    flight_details = select_flight_columns(
        flights, "ruc_aerolinea", "num_vuelo", "estado", delay_minutes
    )
    return flight_details.join(shortage_counts, "id_vuelo")


def billable_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets on which the airport fee is due, as line items for airline billing."""
    tickets, passengers, categories, flights = read_tables(spark, data_dir, *FEE_TABLES)
    tickets_with_category = with_category(
        get_traveled_tickets(tickets, flights, "ruc_aerolinea"), passengers
    )
    return with_fee(tickets_with_category, categories).select(
        "id_ticket", "id_vuelo", "ruc_aerolinea", "id_persona", "categoria", "tarifa"
    )


def fee_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tickets by the first reason, if any, that excludes them from the fee revenue.

    The revenue report drops excluded tickets silently. ``tarifas_soles`` sums the fees of the
    tickets whose category is known.
    """
    tickets, passengers, categories, flights = read_tables(spark, data_dir, *FEE_TABLES)
    tickets_with_flight = skew_join(
        tickets, select_flight_columns(flights, "estado"), "id_vuelo", "left"
    )
    tickets_with_fee = with_fee(
        with_category(tickets_with_flight, passengers, "left"), categories, "left"
    )
    exclusion_rules = {
        "no_viaja": ~is_travelling(),
        "vuelo_desconocido": isnull("estado"),
        "vuelo_cancelado": ~is_active(),
        "pasajero_desconocido": isnull("id_categoria"),
        "categoria_desconocida": isnull("tarifa"),
    }
    reason = first_match(
        ((condition, name) for name, condition in exclusion_rules.items()), "facturable"
    )
    return tickets_with_fee.groupBy(reason.alias("motivo")).agg(
        count("*").alias("tickets"),
        to_amount(zeroifnull(F.sum("tarifa"))).alias("tarifas_soles"),
    )
