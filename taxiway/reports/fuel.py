"""Incident rates per airline, for fuel shortages or any other incident type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from taxiway import labels
from taxiway.functions.numbers import percentage, rounded_ratio
from taxiway.operators.joins import skew_join
from taxiway.sources.dataset import read_table_with_inferred_schema, read_tables
from taxiway.transforms.conform import normalize_flight_columns
from taxiway.transforms.documents import flight_links
from taxiway.transforms.flights import select_flight_columns


def incident_rate_report(
    flights: DataFrame,
    airlines: DataFrame,
    incidents: DataFrame,
    links: DataFrame | None = None,
    *,
    incident_type: str = labels.FUEL_SHORTAGE,
) -> DataFrame:
    """Rank airlines by the number of their flights delayed by incidents of the given type.

    ``flights`` may use either flight schema. ``incidents`` holds either documents, or the flat table
    when its flight ``links`` are given. Rates are over all flights, including cancelled ones. An
    incident that affects two airlines counts for both.
    """
    flight_airlines = select_flight_columns(
        normalize_flight_columns(flights), col("ruc_aerolinea").alias("ruc")
    )
    matching_incidents = incidents.filter(col("tipo_incidencia") == incident_type)
    if links is None:
        incident_flights = flight_links(matching_incidents, distinct=True)
    else:
        incident_ids = matching_incidents.select(
            col("id").alias("id_incidencia")
        ).distinct()
        incident_flights = skew_join(links, incident_ids, "id_incidencia", "semi")
    incident_counts = (
        skew_join(incident_flights, flight_airlines, "id_vuelo")
        .groupBy("ruc")
        .agg(
            count_distinct("id_incidencia").alias("incidencias_combustible"),
            count_distinct("id_vuelo").alias("vuelos_afectados"),
        )
    )
    return (
        airlines.select("ruc", col("nombre").alias("aerolinea"), "alianza")
        .join(
            flight_airlines.groupBy("ruc").agg(count("*").alias("total_vuelos")), "ruc"
        )
        .join(incident_counts, "ruc", "left")
        .fillna(0)
        .withColumns(
            {
                "tasa_por_1000_vuelos": rounded_ratio(
                    "vuelos_afectados", "total_vuelos", per=1000
                ),
                "pct_vuelos_afectados": percentage("vuelos_afectados", "total_vuelos"),
            }
        )
        .orderBy(desc("vuelos_afectados"), desc("tasa_por_1000_vuelos"), "ruc")
    )


def fuel_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by flights affected by fuel shortages, with a rate per thousand flights."""
    return incident_rate_report(
        read_table_with_inferred_schema(spark, data_dir, "vuelo"),
        *read_tables(spark, data_dir, "aerolinea", "incidencias"),
    )
