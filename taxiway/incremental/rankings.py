"""Backfill point-in-time daily snapshots of the weekly top ten failing resources."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from taxiway.functions.incidents import affected_resource_ids, severity_weight
from taxiway.functions.times import dates_between, utc_midnight, ceil_to_utc_date
from taxiway.operators.joins import skew_join
from taxiway.reports.resources import TOP, WINDOW_DAYS
from taxiway.sources.dataset import PERIOD_START, RUN_DATE, read_tables
from taxiway.sources.scratch import new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.documents import filter_reported_between, deduplicate_documents


def compute_daily_rankings(
    incidents: DataFrame,
    resources: DataFrame,
    first_day: date,
    last_day: date,
    *,
    days: int = WINDOW_DAYS,
    top: int = TOP,
) -> DataFrame:
    """Compute the ranking as of each midnight in a date range, ignoring later events.

    All dates are computed in a single scan: incidents are pre-aggregated by resource and day, then
    each total is exploded to every date whose window includes it.
    """
    period = (utc_midnight(lit(day)) for day in (first_day - timedelta(days), last_day))
    daily_totals = (
        deduplicate_documents(filter_reported_between(incidents, *period))
        .withColumn("known_from", ceil_to_utc_date("fecha_reporte"))
        .withColumn("recurso_id", explode(affected_resource_ids()))
        .withColumn("closed_from", ceil_to_utc_date("fecha_cierre"))
        .groupBy("recurso_id", "known_from", "closed_from")
        .agg(count("*").alias("incidents"), F.sum(severity_weight()).alias("weight"))
    )
    resource_ids = resources.select(col("id").alias("recurso_id")).distinct()
    open_count = when(col("fecha") >= col("closed_from"), 0).otherwise(col("incidents"))
    rank_window = Window.partitionBy("fecha").orderBy(
        desc("severidad_ponderada"), desc("incidencias_total"), "recurso_id"
    )
    metrics = (
        skew_join(daily_totals, resource_ids, "recurso_id", "semi")
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("fecha", date_add("known_from", "age"))
        .filter(col("fecha").between(first_day, last_day))
        .groupBy("fecha", "recurso_id")
        .agg(
            F.sum("incidents").alias("incidencias_total"),
            F.sum("weight").alias("severidad_ponderada"),
            F.sum(open_count).alias("incidencias_abiertas"),
        )
    )
    # Spark keeps only each task's top rows per date before the shuffle for this window.
    position = row_number().over(rank_window).alias("posicion")
    return metrics.select("fecha", position, *metrics.columns[1:]).filter(
        col("posicion") <= top
    )


def backfill_resource_ranking(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_day: date = PERIOD_START + timedelta(days=WINDOW_DAYS),
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the stored rankings for the given date range only, and return the full table."""
    incidents, resources = read_tables(spark, data_dir, "incidencias", "recursos")
    rankings = compute_daily_rankings(incidents, resources, first_day, last_day)
    folder = f"{work_dir or new_folder(spark, 'rankings')}/ranking_recursos"
    table = StoredTable(spark, folder, rankings.schema, ["fecha"])
    backfill_dates = spark.range(1).select(
        explode(dates_between(first_day, last_day)).alias("fecha")
    )
    table.upsert(rankings, retire=backfill_dates)
    return table.read()
