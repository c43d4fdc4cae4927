"""Tables derived from aircraft and flights: seats, sequence numbers and nested records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    substring,
    when,
    zeroifnull,
)

from taxiway.functions.flights import is_active, is_travelling
from taxiway.functions.numbers import to_amount, integer_divide, zero_pad
from taxiway.operators.joins import skew_join
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources.dataset import read_table, read_tables
from taxiway.transforms.documents import assignment_rows, flight_links

SEAT_LETTERS = "ABCDEF"


def select_flight_columns(flights: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the flight id, aliased to the join key ``id_vuelo``."""
    return flights.select(col("id").alias("id_vuelo"), *columns)


def select_active_flights(flights: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply ``select_flight_columns`` to the flights that are not cancelled."""
    return select_flight_columns(flights.filter(is_active()), *columns)


def join_active_flights(
    df: DataFrame, flights: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join ``df`` to non-cancelled flights, adding the given flight ``columns``."""
    return skew_join(df, select_active_flights(flights, *columns), "id_vuelo")


def get_traveled_tickets(
    tickets: DataFrame, flights: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the checked-in or boarded tickets on active flights."""
    return join_active_flights(tickets.filter(is_travelling()), flights, *columns)


def expand_seats(aircraft: DataFrame) -> DataFrame:
    """Generate one row per seat up to each aircraft's capacity: ``1A`` to ``1F``, ``2A``, etc."""
    seat_index = col("index")
    seat_row = integer_divide(seat_index, len(SEAT_LETTERS)) + 1
    seat_letter = substring(lit(SEAT_LETTERS), seat_index % len(SEAT_LETTERS) + 1, 1)
    return (
        aircraft.filter(col("capacidad") > 0)
        .select("placa", explode(sequence(lit(0), col("capacidad") - 1)).alias("index"))
        .select(
            col("placa").alias("placa_aeronave"),
            concat(seat_row, seat_letter).alias("codigo"),
        )
    )


def with_airline_sequence(flights: DataFrame) -> DataFrame:
    """Add ``secuencia``, a gapless 1-based row number per airline, ordered by flight id."""
    airline_groups = OrderedGroups.of(flights, "ruc_aerolinea", ["id"])
    return airline_groups.with_running_sum(secuencia=lit(1)).rows


def format_flight_code(prefix: Column) -> Column:
    """Concatenate the prefix and ``secuencia``, zero-padded to at least four digits."""
    return concat(prefix, zero_pad("secuencia", 4))


def nest_flights(
    flights: DataFrame,
    airlines: DataFrame,
    tickets: DataFrame,
    assignments: DataFrame,
    incidents: DataFrame,
) -> DataFrame:
    """Build one record per flight with its airline, ticket totals, resources and incidents.

    Each source is aggregated to one row per flight before the join to avoid fan-out.
    The result includes two id arrays, so a flight's distinct ids must fit in one row.
    """
    sales = tickets.groupBy("id_vuelo").agg(
        count("*").alias("tickets"),
        count_if(is_travelling()).alias("tickets_efectivos"),
        F.sum(when(is_travelling(), col("precio"))).alias("ventas"),
    )
    airline_names = airlines.select(
        col("ruc").alias("ruc_aerolinea"), col("nombre").alias("aerolinea")
    )
    return (
        skew_join(
            select_flight_columns(flights, "estado", "ruc_aerolinea"),
            airline_names,
            "ruc_aerolinea",
            "left",
        )
        .join(sales, "id_vuelo", "left")
        .join(
            _collect_ids_per_flight(assignment_rows(assignments), "id_recurso"),
            "id_vuelo",
            "left",
        )
        .join(
            _collect_ids_per_flight(flight_links(incidents), "id_incidencia"),
            "id_vuelo",
            "left",
        )
        .select(
            col("id_vuelo").alias("id"),
            "estado",
            "aerolinea",
            zeroifnull("tickets").alias("tickets"),
            zeroifnull("tickets_efectivos").alias("tickets_efectivos"),
            to_amount(zeroifnull("ventas")).alias("ventas"),
            coalesce("id_recurso", array()).alias("recursos"),
            coalesce("id_incidencia", array()).alias("incidencias"),
        )
    )


def _collect_ids_per_flight(links: DataFrame, column: str) -> DataFrame:
    return links.groupBy("id_vuelo").agg(sort_array(collect_set(column)).alias(column))


def expand_aircraft_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seat table for all aircraft, with six seats per row."""
    return expand_seats(read_table(spark, data_dir, "aeronave"))


def number_flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight a gapless sequence number within its airline, and a code based on it."""
    flights = read_table(spark, data_dir, "vuelo")
    prefix = substring("num_vuelo", 1, 2).alias("prefix")
    return with_airline_sequence(flights.select("id", "ruc_aerolinea", prefix)).select(
        "id",
        "ruc_aerolinea",
        "secuencia",
        format_flight_code(col("prefix")).alias("codigo"),
    )


def nest_flight_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested record per flight, combining data from all three source systems."""
    return nest_flights(
        *read_tables(
            spark,
            data_dir,
            "vuelo",
            "aerolinea",
            "ticket",
            "asignaciones",
            "incidencias",
        )
    )
