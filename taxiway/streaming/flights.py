"""Streaming aggregations for flights: hourly delays and current flight status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from taxiway import labels
from taxiway.functions.flights import OFF_PEAK, delay, is_active, is_delayed, peak_band
from taxiway.functions.times import HOUR, MINUTE, period_start
from taxiway.sources.dataset import BYTES_PER_BATCH, stream_table
from taxiway.sources.scratch import new_folder
from taxiway.streaming.job import StoredAggregate


def hourly_delays_job(flights: DataFrame, work_dir: str) -> StoredAggregate:
    """Build a job that aggregates flight counts and delays by scheduled UTC hour and type."""
    delay_minutes = delay() / MINUTE
    hourly_metrics = (
        flights.filter(is_active())
        .groupBy(
            period_start("hora_programada", HOUR).alias("hora"),
            "tipo",
            (peak_band("hora_programada") != OFF_PEAK).alias("es_punta"),
        )
        .agg(
            count("*").alias("vuelos"),
            count_if(is_delayed()).alias("vuelos_retrasados"),
            avg(delay_minutes).alias("retraso_promedio_min"),
            F.max(delay_minutes).alias("retraso_max_min"),
        )
    )
    return StoredAggregate(
        hourly_metrics, work_dir, "retrasos_por_hora", ["hora", "tipo"]
    )


def flight_status_job(snapshot_rows: DataFrame, work_dir: str) -> StoredAggregate:
    """Build a job that tracks each flight's latest status, change count, and first alert date.

    A late-arriving row can fall between two existing rows and alter the change count, so the
    streaming state holds each flight's full timeline: one small entry per snapshot date.
    """
    snapshot_date = col("fecha_snapshot")
    is_alert = col("estado").isin(labels.DELAYED, labels.CANCELLED)
    timelines = snapshot_rows.groupBy("id").agg(
        sort_array(collect_set(struct(snapshot_date, "estado"))).alias("timeline"),
        F.min(when(is_alert, snapshot_date)).alias("primera_alerta"),
    )
    timeline = col("timeline")
    status_starts = F.filter(
        timeline,
        lambda entry, i: ~entry["estado"].eqNullSafe(get(timeline, i - 1)["estado"]),
    )
    latest_entry = element_at(timeline, -1)
    flight_status = timelines.select(
        "id",
        latest_entry["estado"].alias("estado"),
        latest_entry["fecha_snapshot"].alias("ultima_fecha"),
        size(timeline).cast("bigint").alias("observaciones"),
        (size(status_starts) - 1).cast("bigint").alias("cambios"),
        try_element_at(status_starts, lit(-1))["fecha_snapshot"].alias("estado_desde"),
        "primera_alerta",
    )
    return StoredAggregate(flight_status, work_dir, "estado_vuelo", ["id"])


def stream_hourly_delays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Aggregate delays per scheduled hour and flight type from the flight stream."""
    flights = stream_table(spark, data_dir, "vuelo", batch_bytes)
    return hourly_delays_job(
        flights, work_dir or new_folder(spark, "stream")
    ).catch_up()


def stream_flight_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Compute each flight's current status from snapshot rows that may arrive out of order."""
    snapshot_rows = stream_table(spark, data_dir, "vuelo_lake", batch_bytes)
    return flight_status_job(
        snapshot_rows, work_dir or new_folder(spark, "stream")
    ).catch_up()
