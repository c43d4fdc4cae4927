"""Anomaly detection for maintenance: flag days on which a resource deviates from its baseline.

Two daily counts are monitored per resource: reported incidents and flights that use it. Baselines
use only preceding days (no lookahead), so each alert could have been raised on the day itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    signum,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from taxiway.functions.incidents import affected_resource_ids
from taxiway.functions.times import utc_date
from taxiway.operators.frames import collect_distinct_dates
from taxiway.operators.joins import skew_join
from taxiway.sources.dataset import read_tables
from taxiway.sources.scratch import materialize
from taxiway.transforms.documents import deduplicate_assignments, get_reported_incidents
from taxiway.transforms.flights import join_active_flights

SIGNALS = ("incidencias", "usos")
HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 7
THRESHOLD = 3.0

# Gamma prior that shrinks a resource toward the average for its type until it has about this many
# events of its own. This keeps a resource's first incident from getting an infinite score.
PRIOR_EVENTS = 2


def compute_daily_activity(
    incidents: DataFrame,
    resources: DataFrame,
    assignments: DataFrame,
    flights: DataFrame,
) -> DataFrame:
    """Count the ``SIGNALS`` per known resource and calendar day, filling gaps with zero.

    The calendar contains only days on which some resource had an incident or a flight. Seasonal
    closures are thus excluded from the history, and an outlier date adds one day instead of years.
    """
    incident_events = get_reported_incidents(incidents).select(
        explode(affected_resource_ids()).alias("recurso_id"),
        utc_date("fecha_reporte").alias("fecha"),
        lit(True).alias("is_incident"),
    )
    usage_events = join_active_flights(
        deduplicate_assignments(assignments), flights, "hora_programada"
    ).select("id_recurso", utc_date("hora_programada"), lit(False))
    daily_counts = materialize(
        incident_events.union(usage_events)
        .groupBy("recurso_id", "fecha")
        .agg(
            count_if("is_incident").alias("incidencias"),
            count_if(~col("is_incident")).alias("usos"),
        )
    )
    calendar = lit(collect_distinct_dates(daily_counts, "fecha")).cast("array<date>")
    return (
        resources.select(col("id").alias("recurso_id"), "tipo")
        .distinct()
        .withColumn("fecha", explode(calendar))
        .join(daily_counts, ["recurso_id", "fecha"], "left")
        .fillna(0, list(SIGNALS))
    )


def detect_anomalous_days(
    activity: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag each resource, day and signal at least ``threshold`` deviations from its forecast.

    The forecast is the resource's recent share of its type's activity, applied to that day's total,
    so an airport-wide busy day raises no alerts. ``puntaje`` is signed: positive for a spike and
    negative for a drop in usage.
    """
    activity = materialize(activity.withColumn("kind", coalesce("tipo", lit(""))))
    peer_avgs = activity.groupBy("kind", "fecha").agg(
        *(avg(s).alias(f"peer_{s}") for s in SIGNALS)
    )
    lookback = (
        Window.partitionBy("recurso_id").orderBy("fecha").rowsBetween(-HISTORY_DAYS, -1)
    )
    history_days = count("*").over(lookback)

    def build_signal_stats(signal: str) -> Column:
        observed = col(signal)
        peer_avg = col(f"peer_{signal}")
        resource_events = F.sum(observed).over(lookback) + PRIOR_EVENTS
        peer_events = F.sum(peer_avg).over(lookback) + PRIOR_EVENTS
        sample_dispersion = try_divide(
            var_samp(observed).over(lookback), avg(observed).over(lookback)
        )
        predictive_dispersion = 1 + peer_avg / peer_events
        return struct(
            lit(signal).alias("senal"),
            observed.alias("observado"),
            (peer_avg * resource_events / peer_events).alias("esperado"),
            greatest(sample_dispersion, predictive_dispersion).alias("dispersion"),
        )

    score = _poisson_residual(col("observado"), col("esperado")) / sqrt("dispersion")
    is_anomaly = (score >= threshold) | (
        (col("senal") == "usos") & (score <= -threshold)
    )
    return (
        skew_join(activity, peer_avgs, ["kind", "fecha"])
        .withColumns(
            {"days": history_days, "signals": array(*map(build_signal_stats, SIGNALS))}
        )
        .filter(col("days") >= MIN_HISTORY_DAYS)
        .select("recurso_id", "tipo", "fecha", inline("signals"))
        .filter(is_anomaly)
        .withColumn("puntaje", score)
        .drop("dispersion")
    )


def _poisson_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is near standard normal even for small counts."""
    log_term = when(
        observed > 0, observed * log(try_divide(observed, expected))
    ).otherwise(0)
    deviance = 2 * greatest(log_term - (observed - expected), lit(0))
    return signum(observed - expected) * sqrt(deviance)


def detect_resource_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Find days on which a resource had unusually many incidents or unusually high or low usage."""
    tables = read_tables(
        spark, data_dir, "incidencias", "recursos", "asignaciones", "vuelo"
    )
    return detect_anomalous_days(compute_daily_activity(*tables), threshold)
