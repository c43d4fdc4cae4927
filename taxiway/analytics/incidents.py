"""Incident impact metrics: open backlog, flight exposure and delay attribution."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from taxiway import labels
from taxiway.functions.flights import delay, is_travelling
from taxiway.functions.incidents import (
    affected_resource_ids,
    delayed_flight_ids,
    severity_weight,
)
from taxiway.functions.numbers import to_wide_decimal
from taxiway.functions.times import (
    HOUR,
    MINUTE,
    dates_between,
    utc_midnight,
    ceil_to_utc_date,
    add_micros,
)
from taxiway.operators.joins import skew_join
from taxiway.operators.ordered import OrderedGroups
from taxiway.session import map_concurrently
from taxiway.sources.dataset import PERIOD_START, RUN_DATE, read_table, read_tables
from taxiway.sources.scratch import materialize
from taxiway.transforms.documents import (
    deduplicate_assignments,
    get_reported_incidents,
    deduplicate_documents,
)
from taxiway.transforms.flights import join_active_flights

OVERDUE_AFTER = 72 * HOUR


def compute_daily_backlog(
    incidents: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count open incidents by severity weight at each midnight from ``first_day`` to ``last_day``.

    Incidents with the same open date range are pre-aggregated before the range is exploded, so the
    exploded row count depends on the number of days rather than the number of incidents.
    """
    reported_at = col("fecha_reporte")
    last_open_date = date_sub(ceil_to_utc_date("fecha_cierre"), 1)
    cohorts = (
        get_reported_incidents(incidents)
        .groupBy(
            severity_weight().alias("peso"),
            greatest(ceil_to_utc_date(reported_at), lit(first_day)).alias("first"),
            least(last_open_date, lit(last_day)).alias("last"),
            ceil_to_utc_date(add_micros(reported_at, OVERDUE_AFTER + 1)).alias(
                "overdue_from"
            ),
        )
        .agg(
            count("*").alias("size"),
            F.sum(to_wide_decimal(unix_micros(reported_at))).alias("reported_total"),
            F.min(struct(reported_at, "id")).alias("oldest"),
        )
    )
    cohort_size = col("size")
    overdue_count = when(col("fecha") >= col("overdue_from"), cohort_size).otherwise(0)
    total_age = cohort_size * to_wide_decimal(unix_micros(utc_midnight("fecha"))) - col(
        "reported_total"
    )
    return (
        cohorts.withColumn("fecha", explode(dates_between(col("first"), col("last"))))
        .groupBy("fecha", "peso")
        .agg(
            F.sum(cohort_size).alias("abiertas"),
            F.sum(overdue_count).alias("mas_de_72h"),
            (F.sum(total_age).cast("double") / F.sum(cohort_size) / HOUR).alias(
                "edad_media_horas"
            ),
            F.min("oldest")["id"].alias("id_mas_antigua"),
        )
    )


def compute_incident_exposure(
    flights: DataFrame, assignments: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Count the incidents open on each of a flight's assigned resources at its scheduled time.

    Joining flights to incidents by resource would be quadratic for a hot key such as a busy radar.
    Instead, a running sum of report (+1) and closure (-1) events is evaluated at each flight.
    """
    has_positive_duration = isnull("fecha_cierre") | (
        col("fecha_cierre") > col("fecha_reporte")
    )
    incident_intervals = (
        get_reported_incidents(incidents)
        .filter(has_positive_duration)
        .select(
            "id",
            "fecha_reporte",
            "fecha_cierre",
            severity_weight().alias("weight"),
            affected_resource_ids().alias("resources"),
            delayed_flight_ids().alias("flights"),
        )
    )
    active_assignments = join_active_flights(
        deduplicate_assignments(assignments), flights, "hora_programada"
    )
    incident_intervals, active_assignments = map_concurrently(
        flights.sparkSession, materialize, [incident_intervals, active_assignments]
    )
    return (
        _count_open_incidents_per_use(active_assignments, incident_intervals)
        .join(
            _count_incidents_listing_flight(active_assignments, incident_intervals),
            ["id_vuelo", "id_recurso"],
            "left",
        )
        .fillna(0, ["declaradas"])
    )


def _count_open_incidents_per_use(
    assignments: DataFrame, incident_intervals: DataFrame
) -> DataFrame:
    def build_event(time_column: str, sign: int) -> Column:
        return struct(col(time_column).alias("time"), lit(sign).alias("sign"))

    deltas = (
        incident_intervals.withColumn("id_recurso", explode("resources"))
        .select(
            "*",
            inline(
                array(build_event("fecha_reporte", 1), build_event("fecha_cierre", -1))
            ),
        )
        .filter(isnotnull("time"))
        .groupBy("id_recurso", "time")
        .agg(
            F.sum("sign").alias("opened"),
            F.sum(col("sign") * col("weight")).alias("weight"),
        )
    )
    timeline = deltas.unionByName(
        assignments.withColumnRenamed("hora_programada", "time"),
        allowMissingColumns=True,
    )
    # Delta rows have a null flight id and nulls sort first, so they apply to flights with the same
    # timestamp.
    return (
        OrderedGroups.of(timeline, "id_recurso", ["time", "id_vuelo"])
        .with_running_sum(
            incidencias=zeroifnull("opened"), severidad_ponderada=zeroifnull("weight")
        )
        .rows.filter(isnotnull("id_vuelo") & (col("incidencias") > 0))
        .select("id_vuelo", "id_recurso", "incidencias", "severidad_ponderada")
    )


def _count_incidents_listing_flight(
    assignments: DataFrame, incident_intervals: DataFrame
) -> DataFrame:
    """Count, per assignment, the open incidents that list both its flight and its resource.

    The incident's and the flight's resource lists are intersected by expanding the shorter list and
    semi-joining it to the longer one, so a long list on either side never causes join fan-out.
    """
    assignment_counts = assignments.groupBy("id_vuelo", "hora_programada").agg(
        count("*").alias("assigned")
    )
    scheduled_time = col("hora_programada")
    is_open = (col("fecha_reporte") <= scheduled_time) & (
        isnull("fecha_cierre") | (col("fecha_cierre") > scheduled_time)
    )
    incident_flights = incident_intervals.withColumn(
        "listed", size("resources")
    ).select(
        "id",
        "fecha_reporte",
        "fecha_cierre",
        "listed",
        explode("flights").alias("id_vuelo"),
    )
    open_links = skew_join(incident_flights, assignment_counts, "id_vuelo").filter(
        is_open
    )
    incident_resources = incident_intervals.select(
        "id", explode("resources").alias("id_recurso")
    )
    is_incident_side_smaller = col("listed") <= col("assigned")
    incident_candidates = skew_join(
        open_links.filter(is_incident_side_smaller).select("id", "id_vuelo"),
        incident_resources,
        "id",
    )
    flight_candidates = skew_join(
        open_links.filter(~is_incident_side_smaller).select("id", "id_vuelo"),
        assignments,
        "id_vuelo",
    )
    assignment_keys = ["id_vuelo", "id_recurso"]
    return (
        skew_join(incident_candidates, assignments, assignment_keys, "semi")
        .select(*assignment_keys)
        .union(
            skew_join(
                flight_candidates, incident_resources, ["id", "id_recurso"], "semi"
            ).select(*assignment_keys)
        )
        .groupBy(*assignment_keys)
        .agg(count("*").alias("declaradas"))
    )


def compute_delay_impact(
    incidents: DataFrame, flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute delay minutes and passenger minutes per incident type.

    Each flight's delay is split equally among the incidents that list it.
    """
    incident_flights = deduplicate_documents(incidents).select(
        "id",
        coalesce("tipo_incidencia", lit(labels.OTHER_INCIDENT)).alias(
            "tipo_incidencia"
        ),
        explode(delayed_flight_ids()).alias("id_vuelo"),
    )
    delay_minutes = greatest(delay() / MINUTE, lit(0.0)).alias("minutes")
    incident_delays = materialize(
        join_active_flights(incident_flights, flights, delay_minutes)
    )
    traveller_counts = tickets.filter(is_travelling()).groupBy("id_vuelo").count()
    incidents_per_flight = F.sum("links").over(Window.partitionBy("id_vuelo"))
    attributed_delays = (
        incident_delays.groupBy("id_vuelo", "tipo_incidencia")
        .agg(count("*").alias("links"), F.max("minutes").alias("minutes"))
        .withColumn("share", col("minutes") * col("links") / incidents_per_flight)
        .join(traveller_counts, "id_vuelo", "left")
        .withColumn("aboard", zeroifnull("count"))
        .groupBy("tipo_incidencia")
        .agg(
            count("*").alias("vuelos"),
            F.sum("aboard").alias("pasajeros"),
            F.sum("share").alias("minutos"),
            F.sum(col("share") * col("aboard")).alias("pasajero_minutos"),
        )
    )
    incident_counts = incident_delays.groupBy("tipo_incidencia").agg(
        count_distinct("id").alias("incidencias")
    )
    return incident_counts.join(attributed_delays, "tipo_incidencia")


def open_incident_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = PERIOD_START + timedelta(days=1),
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Return the count and age of the incidents open at each midnight, by severity weight."""
    return compute_daily_backlog(
        read_table(spark, data_dir, "incidencias"), first_day, last_day
    )


def flights_exposed_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights scheduled on a resource with open incidents, and how many list the flight."""
    return compute_incident_exposure(
        *read_tables(spark, data_dir, "vuelo", "asignaciones", "incidencias")
    )


def incident_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute flight delay and passenger minutes to incident types without double counting."""
    return compute_delay_impact(
        *read_tables(spark, data_dir, "incidencias", "vuelo", "ticket")
    )
