"""Survival analysis of repair times and stratified analysis of peak-hour delays.

Simple averages would be biased by censoring and confounding, respectively.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from taxiway import labels
from taxiway.functions.flights import OFF_PEAK, is_active, is_delayed, peak_band
from taxiway.functions.numbers import integer_divide
from taxiway.functions.times import MINUTE, elapsed_micros, time_literal, utc_date
from taxiway.sources.dataset import AS_OF, read_table
from taxiway.transforms.documents import get_reported_incidents

# Critical z-score for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96


def compute_survival_curves(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Compute Kaplan-Meier curves per incident type, with one row per observed repair duration.

    Incidents still open at ``as_of`` are right-censored. Incidents are pre-aggregated by duration
    in minutes, so each window partition is bounded by the time range rather than the row count.
    """
    cutoff = time_literal(as_of)
    is_repaired = col("fecha_cierre") <= cutoff
    duration = elapsed_micros("fecha_reporte", least("fecha_cierre", cutoff))
    duration_window = Window.partitionBy("tipo_incidencia").orderBy("minutos")
    at_risk = F.sum("ended").over(duration_window.orderBy(desc("minutos")))
    cumulative_product = exp(
        F.sum(log1p(-col("reparadas") / col("en_riesgo"))).over(duration_window)
    )
    survival_probability = when(
        col("reparadas") < col("en_riesgo"), cumulative_product
    ).otherwise(0.0)
    return (
        get_reported_incidents(incidents)
        .filter(duration >= 0)
        .groupBy(
            coalesce("tipo_incidencia", lit(labels.OTHER_INCIDENT)).alias(
                "tipo_incidencia"
            ),
            integer_divide(duration, MINUTE).alias("minutos"),
        )
        .agg(count("*").alias("ended"), count_if(is_repaired).alias("reparadas"))
        .select("tipo_incidencia", "minutos", at_risk.alias("en_riesgo"), "reparadas")
        .filter(col("reparadas") > 0)
        .withColumn("prob_abierta", survival_probability)
    )


def compute_stratified_peak_effect(flights: DataFrame) -> DataFrame:
    """Compute the Mantel-Haenszel odds ratio and test for peak-hour delays, per flight type.

    Flights are stratified by type, airline and day, so airline performance and daily conditions
    such as weather do not confound the comparison of peak and off-peak flights.
    """
    is_peak = peak_band("hora_programada") != OFF_PEAK
    is_late = is_delayed()
    contingency_cells = {
        "a": is_peak & is_late,
        "b": is_peak & ~is_late,
        "c": ~is_peak & is_late,
        "d": ~is_peak & ~is_late,
    }
    a, b, c, d = (col(name).cast("double") for name in contingency_cells)
    n = a + b + c + d
    abs_deviation = F.abs(col("retrasados_punta") - col("esperados"))
    return (
        flights.filter(is_active())
        .groupBy("tipo", "ruc_aerolinea", utc_date("hora_programada"))
        .agg(
            count("*").alias("n"),
            *(
                count_if(contingency_cells[name]).alias(name)
                for name in contingency_cells
            )
        )
        .filter((a + b > 0) & (c + d > 0))
        .groupBy("tipo")
        .agg(
            count("*").alias("estratos"),
            F.sum("n").alias("vuelos"),
            F.sum("a").alias("retrasados_punta"),
            F.sum((a + b) * (a + c) / n).alias("esperados"),
            F.sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))).alias(
                "varianza"
            ),
            try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("razon_momios"),
        )
        .withColumn("significativo", abs_deviation > CRITICAL_VALUE * sqrt("varianza"))
    )


def repair_time_survival(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the probability of an incident staying open over time, accounting for censoring."""
    return compute_survival_curves(read_table(spark, data_dir, "incidencias"), as_of)


def peak_hour_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether peak hours raise the odds of delay among otherwise comparable flights."""
    return compute_stratified_peak_effect(read_table(spark, data_dir, "vuelo"))
