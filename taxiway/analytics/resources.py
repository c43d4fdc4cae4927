"""Jet bridge and radar availability, and jet bridge scheduling conflicts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from taxiway.functions.incidents import affected_resource_ids
from taxiway.functions.times import (
    HOUR,
    MINUTE,
    utc_midnight,
    period_number,
    add_micros,
)
from taxiway.operators.joins import skew_join
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources.dataset import PERIOD_START, RUN_DATE, read_tables
from taxiway.sources.scratch import materialize
from taxiway.transforms.documents import get_bridge_assignments, with_incident_times
from taxiway.transforms.flights import join_active_flights

MIN_BRIDGE_SEPARATION = 45 * MINUTE

# Bucket size for partitioning a bridge's timeline. Must be at least twice MIN_BRIDGE_SEPARATION.
_TIME_BUCKET_SIZE = 6 * HOUR


def compute_availability(
    incidents: DataFrame, resources: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each resource's outage metrics from 00:00 UTC on ``start`` to 00:00 UTC on ``end``.

    Overlapping or adjacent incident intervals are merged into one outage. Open incidents extend to
    the end of the period.
    """
    period_start, period_end = (
        unix_seconds(utc_midnight(lit(day))) for day in (start, end)
    )
    incident_intervals = (
        with_incident_times(incidents)
        .filter(isnotnull("fecha_reporte"))
        .select(
            explode(affected_resource_ids()).alias("recurso_id"),
            greatest(unix_seconds("fecha_reporte"), period_start).alias("down"),
            least(unix_seconds("fecha_cierre"), period_end).alias("up"),
        )
        .filter(col("down") < col("up"))
        .groupBy("recurso_id", "down")
        .agg(F.max("up").alias("up"))
    )
    downtime = (
        OrderedGroups.of(incident_intervals, "recurso_id", ["down"])
        .with_max_before(down_until=col("up"))
        .with_run_number(col("down") <= col("down_until"))
        .rows.groupBy("recurso_id", "run")
        .agg((F.max("up") - F.min("down")).alias("seconds"))
        .groupBy("recurso_id")
        .agg(
            count("*").alias("caidas"),
            F.sum("seconds").alias("segundos_caido"),
            F.max("seconds").alias("caida_max_segundos"),
        )
    )
    period_seconds = period_end - period_start
    return (
        resources.select(col("id").alias("recurso_id"))
        .distinct()
        .join(downtime, "recurso_id", "left")
        .fillna(0)
        .withColumn(
            "disponibilidad", (period_seconds - col("segundos_caido")) / period_seconds
        )
    )


def find_bridge_conflicts(
    flights: DataFrame, assignments: DataFrame, resources: DataFrame
) -> DataFrame:
    """Return conflicting bridge assignments with their conflict count and minimum separation.

    To avoid a self-join on flights, the count is the difference of two running sums over the
    bridge's distinct timestamps, computed per time bucket with an overlap on either side.
    """
    flight_time = coalesce("hora_real", "hora_programada").alias("hora")
    bridge_assignments = get_bridge_assignments(assignments, resources).drop(
        "clase_max"
    )
    active_assignments = materialize(
        join_active_flights(bridge_assignments, flights, flight_time)
    )

    offsets = (-MIN_BRIDGE_SEPARATION, MIN_BRIDGE_SEPARATION)
    overlapping_buckets = sequence(
        *(
            period_number(add_micros("hora", offset), _TIME_BUCKET_SIZE)
            for offset in offsets
        )
    )
    bucket_window = Window.partitionBy("id_recurso", "slice").orderBy("at")
    time_micros = col("at")
    count_before_range, count_through_range = (
        zeroifnull(
            F.sum("flights").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, upper_bound)
            )
        )
        for upper_bound in (-MIN_BRIDGE_SEPARATION, MIN_BRIDGE_SEPARATION - 1)
    )
    min_gap = least(
        time_micros - lag(time_micros).over(bucket_window),
        lead(time_micros).over(bucket_window) - time_micros,
    )
    conflicts = (
        active_assignments.groupBy("id_recurso", "hora")
        .agg(count("*").alias("flights"))
        .withColumns({"at": unix_micros("hora"), "slice": explode(overlapping_buckets)})
        .withColumns(
            {
                "conflictos": count_through_range - count_before_range - 1,
                "separacion_min": when(col("flights") > 1, 0).otherwise(min_gap)
                / MINUTE,
            }
        )
        .filter(
            (col("slice") == period_number("hora", _TIME_BUCKET_SIZE))
            & (col("conflictos") > 0)
        )
    )
    return skew_join(active_assignments, conflicts, ["id_recurso", "hora"]).select(
        "id_recurso", "id_vuelo", "hora", "conflictos", "separacion_min"
    )


def resource_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = RUN_DATE
) -> DataFrame:
    """Return each resource's outage count, downtime and availability over the reporting period."""
    return compute_availability(
        *read_tables(spark, data_dir, "incidencias", "recursos"), start, end
    )


def jet_bridge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights assigned to the same jet bridge less than 45 minutes apart."""
    return find_bridge_conflicts(
        *read_tables(spark, data_dir, "vuelo", "asignaciones", "recursos")
    )
