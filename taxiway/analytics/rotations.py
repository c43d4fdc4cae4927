"""Analyses of consecutive flights per aircraft, crew member or traveller."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
    when,
)

from taxiway.functions.flights import delay, is_delayed, is_travelling
from taxiway.functions.incidents import is_critical
from taxiway.functions.times import DAY, HOUR, MINUTE, elapsed_micros, period_number
from taxiway.operators.ordered import BLOCK_COLUMN, OrderedGroups
from taxiway.operators.reach import find_nearest_source
from taxiway.sources.dataset import read_table, read_tables
from taxiway.transforms.deliveries import get_crew_roster
from taxiway.transforms.documents import flight_links
from taxiway.transforms.flights import select_active_flights, join_active_flights

MAX_TURNAROUND = 6 * HOUR
MAX_LAYOVER = 6 * HOUR
TIGHT_CONNECTION = 45 * MINUTE
MAX_BREAK_ON_DUTY = 8 * HOUR


def _with_previous_flight(
    flights: DataFrame, partition_key: str, *lag_columns: str
) -> OrderedGroups:
    ordered = OrderedGroups.of(flights, partition_key, ["hora_programada", "id_vuelo"])
    return ordered.with_previous(*lag_columns)


def _scheduled_gap() -> Column:
    return elapsed_micros("previous.hora_programada", "hora_programada")


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Find runs of two or more delayed flights per aircraft, at most ``MAX_TURNAROUND`` apart."""
    aircraft_flights = select_active_flights(
        flights,
        "placa_aeronave",
        "hora_programada",
        is_delayed().alias("delayed"),
        (delay() / MINUTE).alias("minutes"),
    )
    continues_chain = col("previous.delayed") & (_scheduled_gap() <= MAX_TURNAROUND)
    sessionized = (
        _with_previous_flight(aircraft_flights, "placa_aeronave", "delayed")
        .with_run_number(continues_chain)
        .rows
    )
    sort_key = struct("hora_programada", "id_vuelo")
    return (
        sessionized.filter("delayed")
        .groupBy("placa_aeronave", "run")
        .agg(
            F.min(sort_key)["id_vuelo"].alias("id_vuelo_inicial"),
            F.max(sort_key)["id_vuelo"].alias("id_vuelo_final"),
            count("*").alias("vuelos"),
            F.sum("minutes").alias("retraso_total_min"),
        )
        .filter(col("vuelos") > 1)
        .select(
            "id_vuelo_inicial",
            "id_vuelo_final",
            "placa_aeronave",
            "vuelos",
            "retraso_total_min",
        )
    )


def compute_duty_periods(roster: DataFrame, flights: DataFrame) -> DataFrame:
    """Sessionize each employee's flights into duty periods.

    Each period includes the preceding rest time and the number of flights whose origin differs from
    the destination of the previous flight in that period.
    """
    crew_flights = join_active_flights(
        roster, flights, "hora_programada", "origen", "destino"
    )
    continues_duty = _scheduled_gap() <= MAX_BREAK_ON_DUTY
    sessionized = (
        _with_previous_flight(crew_flights, "id_empleado", "destino")
        .with_run_number(continues_duty)
        .rows
    )
    return (
        sessionized.groupBy("id_empleado", "run")
        .agg(
            F.min("hora_programada").alias("inicio"),
            F.max("hora_programada").alias("fin"),
            count("*").alias("vuelos"),
            count_if(continues_duty & (col("origen") != col("previous.destino"))).alias(
                "saltos"
            ),
            F.max(when(~continues_duty, _scheduled_gap() / HOUR)).alias(
                "descanso_horas"
            ),
        )
        .drop("run")
    )


def count_connections(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Count passenger connections per origin, stopover and destination."""
    passenger_flights = (
        tickets.filter(is_travelling()).select("id_persona", "id_vuelo").distinct()
    )
    legs = join_active_flights(
        passenger_flights, flights, "hora_programada", "hora_real", "origen", "destino"
    )
    is_same_airport = col("previous.destino") == col("origen")
    is_connection = (
        is_same_airport & (_scheduled_gap() > 0) & (_scheduled_gap() <= MAX_LAYOVER)
    )
    is_tight = elapsed_micros("previous.hora_real", "hora_real") < TIGHT_CONNECTION
    return (
        _with_previous_flight(legs, "id_persona", "hora_real", "origen", "destino")
        .rows.filter(is_connection)
        .groupBy(
            col("previous.origen").alias("origen"),
            col("origen").alias("escala"),
            "destino",
        )
        .agg(
            count("*").alias("conexiones"),
            count_distinct("id_persona").alias("personas"),
            avg(_scheduled_gap() / MINUTE).alias("minutos_promedio"),
            count_if(is_tight).alias("ajustadas"),
        )
    )


def find_knock_on_flights(
    incidents: DataFrame, flights: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find the flights reachable from a critical incident through shared aircraft and crew.

    Each row has the minimum hop count and the nearest incident's id. Ties go to the lowest id.
    """
    incident_flights = flight_links(incidents.filter(is_critical()))
    sources = join_active_flights(incident_flights, flights, "hora_programada").select(
        col("id_vuelo").alias("node"),
        period_number("hora_programada", DAY).alias("day"),
        col("id_incidencia").alias("source"),
    )
    reachable_flights = find_nearest_source(
        _build_propagation_edges(flights, roster), sources
    )
    return reachable_flights.toDF("id_vuelo", "saltos", "id_incidencia")


def _build_propagation_edges(flights: DataFrame, roster: DataFrame) -> DataFrame:
    """Build edges between consecutive flights of each aircraft or crew member.

    Edges are grouped into paths, identified by the ``line`` column and ordered by ``position``.
    """

    def select_rotation_legs(df: DataFrame, key_column: str) -> DataFrame:
        rotation_key = concat_ws(":", lit(key_column[0]), key_column).alias("rotation")
        return df.select(rotation_key, "hora_programada", "id_vuelo")

    aircraft_flights = select_active_flights(
        flights, "placa_aeronave", "hora_programada"
    )
    crew_flights = join_active_flights(roster, flights, "hora_programada")
    ordered = _with_previous_flight(
        select_rotation_legs(aircraft_flights, "placa_aeronave").union(
            select_rotation_legs(crew_flights, "id_empleado")
        ),
        "rotation",
    )
    running_break_count = count_if(_scheduled_gap() > MAX_TURNAROUND).over(
        ordered.within_block
    )
    return (
        ordered.blocks.select(
            struct("rotation", BLOCK_COLUMN, running_break_count.alias("breaks")).alias(
                "line"
            ),
            row_number().over(ordered.within_block).alias("position"),
            col("previous.id_vuelo").alias("start"),
            col("id_vuelo").alias("end"),
            period_number("previous.hora_programada", DAY).alias("start_day"),
            period_number("hora_programada", DAY).alias("end_day"),
            _scheduled_gap().alias("gap"),
        )
        .filter(col("gap") <= MAX_TURNAROUND)
        .drop("gap")
    )


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay chains in each aircraft's rotation, with the first flight of each chain."""
    return find_delay_chains(read_table(spark, data_dir, "vuelo"))


def crew_duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the delivered rosters into duty periods per crew member."""
    file_lines, flights = read_tables(spark, data_dir, "archivo_linea", "vuelo")
    return compute_duty_periods(get_crew_roster(file_lines), flights)


def passenger_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connection counts per route pair, including how many were tight after delays."""
    return count_connections(*read_tables(spark, data_dir, "ticket", "vuelo"))


def incident_knock_on_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downstream flights that critical incidents can affect via shared aircraft and crew."""
    incidents, flights, file_lines = read_tables(
        spark, data_dir, "incidencias", "vuelo", "archivo_linea"
    )
    return find_knock_on_flights(incidents, flights, get_crew_roster(file_lines))
