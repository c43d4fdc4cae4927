"""Audits that list records that are inconsistent across tables and systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from taxiway import labels
from taxiway.functions.flights import is_travelling
from taxiway.functions.numbers import to_amount
from taxiway.functions.times import utc_date
from taxiway.operators.frames import first_per_key
from taxiway.operators.joins import skew_join
from taxiway.schemas import TABLES
from taxiway.sources.dataset import read_tables
from taxiway.transforms.deliveries import (
    DELIVERY_ORDER,
    get_crew_roster,
    parse_valid_rows,
)
from taxiway.transforms.documents import get_bridge_assignments
from taxiway.transforms.flights import select_active_flights, select_flight_columns

MIN_CREW, MAX_CREW = 3, 6


def audit_boarding(
    tickets: DataFrame, checkins: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return one row per ticket and violated rule, comparing its state, check-in and flight."""
    state = col("estado_boarding")
    is_checked_in = isnotnull("fecha_hora")
    is_not_travelling = state.isin(labels.ISSUED, labels.NO_SHOW, labels.CANCELLED)
    rules = {
        "sin_checkin": is_travelling() & ~is_checked_in,
        "checkin_indebido": is_not_travelling & is_checked_in,
        "vuelo_cancelado": (col("estado") == labels.CANCELLED)
        & (state != labels.CANCELLED),
        "checkin_tardio": col("fecha_hora") > col("hora_programada"),
        "emision_tardia": col("fecha_emision") > utc_date("hora_programada"),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    tickets_with_checkin = tickets.join(checkins, "id_ticket", "left")
    schedule = select_flight_columns(flights, "estado", "hora_programada")
    return (
        skew_join(tickets_with_checkin, schedule, "id_vuelo", "left")
        .select(
            "id_ticket", violated_rule.alias("regla"), "id_vuelo", "estado_boarding"
        )
        .filter(isnotnull("regla"))
    )


def audit_bridges(
    flights: DataFrame,
    aircraft: DataFrame,
    assignments: DataFrame,
    resources: DataFrame,
) -> DataFrame:
    """Return active flights with no jet bridge, or with one too small for their aircraft class."""
    aircraft_classes = aircraft.select(col("placa").alias("placa_aeronave"), "clase")
    flights_with_class = skew_join(
        select_active_flights(flights, "placa_aeronave"),
        aircraft_classes,
        "placa_aeronave",
        "left",
    )
    # Pre-aggregate undersized bridge counts for every class so the join has one row per flight.
    undersized_counts = [
        count_if(col("clase_max").isin(*labels.AIRCRAFT_CLASSES[:rank]))
        for rank in range(len(labels.AIRCRAFT_CLASSES))
    ]
    bridge_counts = (
        get_bridge_assignments(assignments, resources)
        .groupBy("id_vuelo")
        .agg(
            count("*").alias("mangas"),
            _map_by_aircraft_class(undersized_counts).alias("too_small"),
        )
    )
    finding = when(col("mangas") == 0, "sin_manga").when(
        col("mangas_pequenas") > 0, "manga_pequena"
    )
    return (
        flights_with_class.join(bridge_counts, "id_vuelo", "left")
        .withColumn("mangas_pequenas", try_element_at("too_small", "clase"))
        .fillna(0, ["mangas", "mangas_pequenas"])
        .select(
            "id_vuelo", finding.alias("hallazgo"), "mangas", "mangas_pequenas", "clase"
        )
        .filter(isnotnull("hallazgo"))
    )


def _map_by_aircraft_class(values: list[Column]) -> Column:
    return map_from_arrays(lit(list(labels.AIRCRAFT_CLASSES)), array(*values))


def audit_rosters(
    flights: DataFrame, roster: DataFrame, licences: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return active flights with an invalid crew size, or crew lacking a licence or staff record.

    ``roster`` must contain distinct (employee, flight) pairs; ``licences`` and ``staff`` may
    contain duplicate employees.
    """
    credentials = (
        licences.select("id_empleado", lit(True).alias("is_licence"))
        .union(staff.select("id", lit(False)))
        .groupBy("id_empleado")
        .agg(
            bool_or("is_licence").alias("licensed"),
            bool_or(~col("is_licence")).alias("on_staff"),
        )
    )
    crew_counts = (
        skew_join(roster, credentials, "id_empleado", "left")
        .groupBy("id_vuelo")
        .agg(
            count("*").alias("tripulantes"),
            (count("*") - count_if("licensed")).alias("sin_licencia"),
            (count("*") - count_if("on_staff")).alias("sin_ficha"),
        )
    )
    has_invalid_size = ~col("tripulantes").between(MIN_CREW, MAX_CREW)
    return (
        select_active_flights(flights)
        .join(crew_counts, "id_vuelo", "left")
        .fillna(0)
        .filter(has_invalid_size | (col("sin_licencia") > 0) | (col("sin_ficha") > 0))
    )


def reconcile_bags(
    bags: DataFrame, tickets: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count bags, unaccompanied bags and passengers whose declared bags are missing, per flight.

    Bags and tickets are unioned and aggregated to one row per flight and person, which avoids
    double-counting bags when a passenger has multiple tickets.
    """
    baggage_checkins = checkins.filter("con_equipaje").select(
        "id_ticket", "con_equipaje"
    )
    ticket_flags = (
        tickets.join(baggage_checkins, "id_ticket", "left")
        .select(
            "id_vuelo", "id_persona", is_travelling().alias("travels"), "con_equipaje"
        )
        .filter(col("travels") | col("con_equipaje"))
    )
    passenger_totals = (
        ticket_flags.unionByName(
            bags.select("id_vuelo", "id_persona", "peso"), allowMissingColumns=True
        )
        .groupBy("id_vuelo", "id_persona")
        .agg(
            count("peso").alias("bags"),
            F.sum("peso").alias("kilos"),
            (count_if("travels") > 0).alias("travels"),
            (count_if("con_equipaje") > 0).alias("declared"),
        )
    )
    unaccompanied_bags = when(col("travels"), 0).otherwise(col("bags"))
    return (
        passenger_totals.filter((col("bags") > 0) | col("declared"))
        .groupBy("id_vuelo")
        .agg(
            F.sum("bags").alias("maletas"),
            to_amount(zeroifnull(F.sum("kilos"))).alias("kilos"),
            F.sum(unaccompanied_bags).alias("maletas_sin_viajero"),
            count_if(col("bags") == 0).alias("personas_sin_maleta"),
        )
    )


def boarding_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickets whose boarding state, check-in and flight conflict, distorting fee revenue."""
    return audit_boarding(*read_tables(spark, data_dir, "ticket", "checkin", "vuelo"))


def jet_bridge_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights that have no jet bridge, or a bridge too small for their aircraft."""
    return audit_bridges(
        *read_tables(spark, data_dir, "vuelo", "aeronave", "asignaciones", "recursos")
    )


def crew_roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights whose delivered roster has an invalid size or members missing credentials."""
    flights, lines = read_tables(spark, data_dir, "vuelo", "archivo_linea")
    licences = parse_valid_rows(lines, TABLES["tripulacion"])
    staff = parse_valid_rows(lines, TABLES["empleado"])
    return audit_rosters(flights, get_crew_roster(lines), licences, staff)


def baggage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered bags against tickets and check-ins, per flight.

    Bags are deduplicated by tag, keeping the first valid line.
    """
    lines, tickets, checkins = read_tables(
        spark, data_dir, "archivo_linea", "ticket", "checkin"
    )
    bags = first_per_key(
        parse_valid_rows(lines, TABLES["equipaje"]), ["id"], DELIVERY_ORDER
    )
    return reconcile_bags(bags, tickets, checkins)
