"""Flight punctuality and load factor metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rank, unix_date

from taxiway import labels
from taxiway.functions.flights import is_active, is_delayed, is_travelling
from taxiway.functions.times import utc_date
from taxiway.operators.joins import skew_join
from taxiway.sources.dataset import read_table, read_tables
from taxiway.transforms.flights import select_active_flights


def compute_rolling_punctuality(flights: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day delay counts per airline, and rank airlines each day.

    The windows run over daily aggregates, so partition size is bounded by the number of days or
    airlines.
    """
    daily_counts = (
        flights.filter(is_active())
        .groupBy("ruc_aerolinea", utc_date("hora_programada").alias("fecha"))
        .agg(count("*").alias("vuelos"), count_if(is_delayed()).alias("retrasados"))
    )
    window_7d = (
        Window.partitionBy("ruc_aerolinea")
        .orderBy(unix_date("fecha"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_counts.withColumn("vuelos_7d", F.sum("vuelos").over(window_7d))
        .withColumn("retrasados_7d", F.sum("retrasados").over(window_7d))
        .withColumn("pct_7d", 100 * col("retrasados_7d") / col("vuelos_7d"))
        .withColumn(
            "puesto", rank().over(Window.partitionBy("fecha").orderBy("pct_7d"))
        )
    )


def compute_load_factors(
    flights: DataFrame, aircraft: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Count seats, travellers, no-shows and overbooked flights per airline and directed route."""
    route_keys = ["ruc_aerolinea", "origen", "destino"]
    capacities = aircraft.filter(col("capacidad") > 0).select(
        col("placa").alias("placa_aeronave"), "capacidad"
    )
    boarding_status = col("estado_boarding")
    ticket_counts = tickets.groupBy("id_vuelo").agg(
        count_if(is_travelling()).alias("travellers"),
        count_if(boarding_status == labels.NO_SHOW).alias("no_shows"),
        count_if(boarding_status != labels.CANCELLED).alias("booked"),
    )
    return (
        skew_join(
            select_active_flights(flights, *route_keys, "placa_aeronave"),
            capacities,
            "placa_aeronave",
        )
        .join(ticket_counts, "id_vuelo", "left")
        .fillna(0)
        .groupBy(*route_keys)
        .agg(
            count("*").alias("vuelos"),
            F.sum("capacidad").alias("asientos"),
            F.sum("travellers").alias("pasajeros"),
            F.sum("no_shows").alias("no_shows"),
            count_if(col("booked") > col("capacidad")).alias("vuelos_sobrevendidos"),
        )
        .withColumn("ocupacion", col("pasajeros") / col("asientos"))
    )


def airline_rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's daily delay counts, rolling seven-day delay rate and daily rank."""
    return compute_rolling_punctuality(read_table(spark, data_dir, "vuelo"))


def route_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger load factor per airline and route."""
    return compute_load_factors(
        *read_tables(spark, data_dir, "vuelo", "aeronave", "ticket")
    )
