"""Daily pipeline that snapshots a flight extract, updates the catalog and records its metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from taxiway.functions.flights import Mode, is_active, is_delayed, is_travelling
from taxiway.functions.numbers import to_amount
from taxiway.incremental.progress import get_pending_dates
from taxiway.operators.frames import create_small_df
from taxiway.plans.lake_catalog import TypedLake
from taxiway.reports.fees import with_category, with_fee
from taxiway.sources.dataset import read_tables
from taxiway.sources.scratch import materialize, new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.conform import to_flight_table, get_snapshot

DAILY_DATABASE = "airport_daily"

_HISTORY_SCHEMA = (
    "fecha_snapshot date, vuelos bigint, vuelos_activos bigint, vuelos_retrasados bigint,"
    " pasajeros bigint, recaudacion_soles decimal(20,2)"
)


def compute_fees_per_flight(
    tickets: DataFrame, passengers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the ticket count and total fees per flight id, assuming it is not cancelled.

    The result does not depend on the snapshot date.
    """
    chargeable_tickets = with_category(tickets.filter(is_travelling()), passengers)
    return (
        with_fee(chargeable_tickets, categories)
        .groupBy(col("id_vuelo").alias("id"))
        .agg(count("*").alias("tickets"), F.sum("tarifa").alias("fees"))
    )


def compute_summary_metrics(flights: DataFrame, fees: DataFrame) -> DataFrame:
    """Return one row of total, active and delayed flight counts, passengers and fee revenue.

    Delays, passengers and revenue cover active flights only.
    """
    active = is_active()
    return flights.join(fees, "id", "left").agg(
        count("*").alias("vuelos"),
        count_if(active).alias("vuelos_activos"),
        count_if(active & is_delayed(Mode.LAKE)).alias("vuelos_retrasados"),
        zeroifnull(F.sum(when(active, col("tickets")))).alias("pasajeros"),
        to_amount(zeroifnull(F.sum(when(active, col("fees"))))).alias(
            "recaudacion_soles"
        ),
    )


def refresh_pending_dates(
    lake: TypedLake, extracts: DataFrame, fees: DataFrame
) -> DataFrame:
    """Process each pending ``fecha_snapshot`` in the extracts and return the metrics history.

    A date is complete once its metrics are appended to the history, which is the last step. All
    earlier steps are idempotent, so a restart reprocesses the first incomplete date.
    """
    history = StoredTable(
        lake.spark, f"{lake.root}/history/cifras_diarias", _HISTORY_SCHEMA
    )
    counts_by_date = dict(extracts.groupBy("fecha_snapshot").count().collect())
    pending_dates = get_pending_dates(history, counts_by_date)
    if len(pending_dates) > 1:
        fees = materialize(fees)
    for day in pending_dates:
        lake.publish(
            "vuelo",
            to_flight_table(get_snapshot(extracts, day)),
            day,
            counts_by_date[day],
        )
        metrics = compute_summary_metrics(lake.catalog.table("vuelo"), fees).first()
        history.append(
            create_small_df(lake.spark, [(day, *metrics)], _HISTORY_SCHEMA),
            day.isoformat(),
        )
    return history.read()


def daily_lake_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str = DAILY_DATABASE,
) -> DataFrame:
    """Snapshot, publish and report on each day's flight extract, resuming an interrupted run."""
    extracts, *fee_tables = read_tables(
        spark, data_dir, "vuelo_lake", "ticket", "pasajero", "categoria_migratoria"
    )
    lake = TypedLake(spark, work_dir or new_folder(spark, "lake"), database)
    return refresh_pending_dates(lake, extracts, compute_fees_per_flight(*fee_tables))
