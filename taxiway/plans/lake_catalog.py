"""Write tables to the lake's typed zone and register them in a single catalog database."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taxiway.schemas import COLLECTIONS, TABLES
from taxiway.session import map_concurrently, run_concurrently
from taxiway.sources.catalog import LakeCatalog, MissingTableError
from taxiway.sources.dataset import (
    RELATIONAL_SOURCES,
    RUN_DATE,
    read_table,
    read_tables_by_name,
)
from taxiway.sources.folders import write_output
from taxiway.sources.lake import LakeTable, Zone, reconcile_row_counts
from taxiway.sources.scratch import new_folder
from taxiway.transforms.conform import (
    to_flight_table,
    list_snapshot_dates,
    get_snapshot,
    cast_snapshot,
)
from taxiway.transforms.documents import flatten_collections

logger = logging.getLogger(__name__)

LAKE_DATABASE = "airport_lake"


class TypedLake:
    """Dated Parquet snapshots, with exactly one per table registered in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str = LAKE_DATABASE):
        self.spark = spark
        self.root = root
        self.catalog = LakeCatalog(spark, database, root)

    def snapshots(self, name: str, zone: Zone = Zone.TYPED) -> LakeTable:
        """Return the ``LakeTable`` holding a declared table's snapshots in ``zone``."""
        return LakeTable(self.spark, self.root, TABLES[name].system, name, zone)

    def read(self, name: str) -> DataFrame:
        """Read a table's latest typed snapshot directly from storage, bypassing the catalog."""
        table = self.snapshots(name)
        latest_date = table.date_as_of(date.max)
        if latest_date is None:
            raise MissingTableError(f"{self.root} has no typed snapshot of {name}")
        return table.read(latest_date)

    def store(
        self,
        name: str,
        df: DataFrame,
        day: date,
        expected_count: int | None = None,
        *,
        pending: bool = False,
    ) -> str:
        """Write a snapshot, verify its row count by reading it back, and return its folder.

        ``expected_count`` defaults to the number of rows passed to the writer. A ``pending``
        snapshot is not visible to readers until its folder is marked complete.
        """
        table = self.snapshots(name)

        def verify_row_count(stored_df: DataFrame, rows_written: int) -> None:
            reconcile_row_counts(
                name,
                rows_written if expected_count is None else expected_count,
                stored_df.count(),
            )

        rows_written = table.write(df, day, verify=verify_row_count, pending=pending)
        logger.info("%s: %d rows -> %s", name, rows_written, table.folder(day))
        return table.last_run(day)

    def publish(
        self, name: str, df: DataFrame, day: date, expected_count: int | None = None
    ) -> None:
        """Write and verify a snapshot, then point the catalog table at it."""
        self.catalog.register(
            name, self.store(name, df, day, expected_count), df.schema
        )

    def publish_all(self, tables: Mapping[str, DataFrame], day: date) -> None:
        """Publish several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.publish(name, tables[name], day), tables
        )

    def publish_raw(self, as_of: date) -> list[str]:
        """Cast and publish each table's latest raw snapshot up to ``as_of``; return their names."""
        latest_dates = {
            name: self.snapshots(name, Zone.RAW).date_as_of(as_of) for name in TABLES
        }
        available_tables = [name for name, day in latest_dates.items() if day]

        def cast_and_publish(name: str) -> None:
            raw_df = self.snapshots(name, Zone.RAW).read(latest_dates[name])
            self.publish(name, cast_snapshot(raw_df, TABLES[name]), latest_dates[name])

        map_concurrently(self.spark, cast_and_publish, available_tables)
        return available_tables

    def publish_flight_snapshots(self, snapshots: DataFrame, default_day: date) -> None:
        """Write every flight snapshot and register only the latest in the catalog."""
        *older_dates, latest_date = list_snapshot_dates(snapshots) or [default_day]

        def write_snapshot(day: date) -> None:
            flights = to_flight_table(get_snapshot(snapshots, day))
            if day == latest_date:
                self.publish("vuelo", flights, day)
            else:
                self.snapshots("vuelo").write(flights, day)

        map_concurrently(self.spark, write_snapshot, [latest_date, *older_dates])


def register_lake_catalog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str = LAKE_DATABASE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Register all three systems' tables in one database and count their rows via the catalog.

    A five-row preview of the flights is saved in the lake's ``preview`` folder.
    """
    lake = TypedLake(spark, work_dir or new_folder(spark, "lake"), database)
    tables = read_tables_by_name(
        spark, data_dir, *(n for n in RELATIONAL_SOURCES if n != "vuelo")
    )
    tables |= flatten_collections(read_tables_by_name(spark, data_dir, *COLLECTIONS))
    run_concurrently(
        spark,
        lambda: lake.publish_all(tables, run_date),
        lambda: lake.publish_flight_snapshots(
            read_table(spark, data_dir, "vuelo_lake"), run_date
        ),
    )
    write_output(lake.catalog.preview("vuelo"), f"{lake.root}/preview/vuelo")
    return lake.catalog.smoke_test(["vuelo", *tables])
