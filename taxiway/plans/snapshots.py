"""Store dated snapshots of the flight table and read it as of a given date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from taxiway.functions.columns import empty_to_null
from taxiway.operators.frames import create_empty_df
from taxiway.schemas import DATE, FLIGHT_SYSTEM, TABLES, TEXT, make_struct
from taxiway.session import map_concurrently
from taxiway.sources.csv_files import LOSSLESS_STYLE
from taxiway.sources.dataset import read_table
from taxiway.sources.lake import LakeTable, OnEmpty
from taxiway.sources.scratch import new_folder
from taxiway.transforms.conform import (
    list_snapshot_dates,
    get_snapshot,
    normalize_flight_columns,
)


def store_snapshots(
    table: LakeTable, snapshots: DataFrame, on_empty: OnEmpty = OnEmpty.HEADER
) -> None:
    """Write each ``fecha_snapshot`` to its own date partition, overwriting any existing data."""

    def write_snapshot(snapshot_date: date) -> None:
        table.write(
            get_snapshot(snapshots, snapshot_date).drop("fecha_snapshot"),
            snapshot_date,
            on_empty,
            LOSSLESS_STYLE,
        )

    map_concurrently(table.spark, write_snapshot, list_snapshot_dates(snapshots))


def read_flights_as_of(table: LakeTable, as_of: date) -> DataFrame:
    """Read the latest raw flight snapshot on or before ``as_of``, leaving timestamps as strings."""
    snapshot_date = table.date_as_of(as_of)
    if snapshot_date:
        flights = normalize_flight_columns(table.read(snapshot_date))
    else:
        flights = create_empty_df(
            table.spark, make_struct(**dict.fromkeys(TABLES["vuelo"].columns, TEXT))
        )
    return flights.select(
        col("id").cast("bigint"),
        lit(snapshot_date).cast(DATE).alias("fecha_snapshot"),
        "num_vuelo",
        "hora_programada",
        empty_to_null("hora_real").alias("hora_real"),
        "estado",
        "tipo",
        "placa_aeronave",
        "ruc_aerolinea",
    )


def snapshot_read_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: date = date(2026, 4, 20),
) -> DataFrame:
    """Store the flight snapshots in the lake, then read the flight table as of the given date."""
    table = LakeTable(
        spark, work_dir or new_folder(spark, "lake"), FLIGHT_SYSTEM, "vuelo"
    )
    store_snapshots(table, read_table(spark, data_dir, "vuelo_lake"))
    return read_flights_as_of(table, as_of)
