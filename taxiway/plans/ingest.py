"""Ingest a full snapshot of each source system into dated CSV folders in the lake.

A live source can change during extraction, so each table or collection is read exactly once. All of
a system's snapshots are read back and reconciled, then published in one atomic commit. If a run
fails or is interrupted, readers continue to see the previous snapshots.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, zeroifnull

from taxiway.functions.times import offset_text
from taxiway.operators.frames import create_small_df
from taxiway.schemas import (
    COLLECTIONS,
    FLIGHT_SYSTEM,
    INCIDENTS,
    INFRASTRUCTURE_SYSTEM,
    PASSENGER_SYSTEM,
)
from taxiway.session import map_concurrently, run_concurrently, is_single_machine
from taxiway.sources.commits import Commit
from taxiway.sources.csv_files import PLAIN_STYLE, CsvStyle, count_empty_fields
from taxiway.sources.dataset import RUN_DATE, read_system_tables, read_tables_by_name
from taxiway.sources.lake import LakeTable, OnEmpty, Zone, reconcile_row_counts
from taxiway.sources.scratch import Staged, new_folder
from taxiway.transforms.documents import (
    flat_row_counts,
    flatten,
    has_required_fields,
    replace_description_commas,
)

logger = logging.getLogger(__name__)

# Callback taking a table name and a DataFrame of strings. Its first action must scan every row.
Consumer = Callable[[str, DataFrame], None]


@dataclass(frozen=True)
class IngestRun:
    """Settings for one ingestion run. ``destination`` is ignored in a dry run, otherwise required.

    If ``compressed`` is set, the CSV part files are gzipped. ``consumer`` receives each non-empty
    snapshot during read-back, before the commit, so it does not need to parse the files again.
    """

    run_date: date
    destination: str | None = None
    dry_run: bool = False
    local_folder: str = "output"
    compressed: bool = False
    consumer: Consumer | None = None

    def __post_init__(self) -> None:
        if not self.dry_run and not self.destination:
            raise ValueError("a real run needs a destination")

    def root(self, spark: SparkSession) -> str:
        """Return the output root. A cluster has no local folder, so its dry runs use scratch space."""
        if not self.dry_run:
            return self.destination
        if is_single_machine(spark):
            return f"file://{Path(self.local_folder).resolve()}"
        return new_folder(spark, "dry-run")


class IngestResult(NamedTuple):
    """Manifest entry for one table, with its source row count and read-back metrics."""

    tabla: str
    ruta: str | None = None
    cabecera: str | None = None
    filas_leidas: int = 0
    filas_escritas: int = 0
    caracteres: int = 0
    campos_vacios: int = 0


_INGEST_RESULT_SCHEMA = (
    "tabla string, ruta string, cabecera string, filas_leidas bigint, filas_escritas bigint,"
    " caracteres bigint, campos_vacios bigint"
)


def write_table_snapshot(
    table: LakeTable,
    df: DataFrame,
    day: date,
    commit: Commit,
    on_empty: OnEmpty,
    style: CsvStyle = PLAIN_STYLE,
    consumer: Consumer | None = None,
) -> IngestResult:
    """Write one table's snapshot as part of a commit and reconcile its row count."""
    length_sums = (
        F.sum(length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    metric_exprs = (
        count("*").alias("rows"),
        sum(map(zeroifnull, length_sums), lit(0)).alias("characters"),
        count_empty_fields(df.columns).alias("empty"),
    )
    metric_values = []

    def verify_row_count(stored_df: DataFrame, rows_read: int) -> None:
        if consumer and rows_read:
            observation = Observation()
            consumer(table.name, stored_df.observe(observation, *metric_exprs))
            metric_values.extend(observation.get.values())
        else:
            metric_values.extend(stored_df.agg(*metric_exprs).first())
        reconcile_row_counts(table.name, rows_read, metric_values[0])

    rows_read = table.write(df, day, on_empty, style, verify_row_count, commit)
    if rows_read is None:
        logger.info("%s: empty, skipped", table.name)
        return IngestResult(table.name)
    logger.info("%s: %d rows -> %s", table.name, rows_read, table.folder(day))
    header = ",".join(df.columns)
    return IngestResult(
        table.name, table.relative_folder(day), header, rows_read, *metric_values
    )


def ingest_passengers(
    spark: SparkSession, tables: Mapping[str, DataFrame], run: IngestRun
) -> DataFrame:
    """Snapshot the passenger system's tables, skipping empty ones, and return the manifest."""
    style = CsvStyle(compressed=run.compressed)
    manifest = _ingest_tables(spark, PASSENGER_SYSTEM, tables, run, OnEmpty.SKIP, style)
    return manifest.drop("cabecera", "campos_vacios")


def ingest_flights(
    spark: SparkSession, tables: Mapping[str, DataFrame], run: IngestRun
) -> DataFrame:
    """Snapshot the flight system's tables, header-only if empty, and return the manifest."""
    style = CsvStyle(time_text=offset_text, compressed=run.compressed)
    manifest = _ingest_tables(spark, FLIGHT_SYSTEM, tables, run, OnEmpty.HEADER, style)
    return manifest.drop("caracteres")


def _ingest_tables(
    spark: SparkSession,
    system: str,
    tables: Mapping[str, DataFrame],
    run: IngestRun,
    on_empty: OnEmpty,
    style: CsvStyle,
) -> DataFrame:
    root = run.root(spark)

    def ingest_table(name: str) -> IngestResult:
        table = LakeTable(spark, root, system, name)
        df = tables[name]
        return write_table_snapshot(
            table, df, run.run_date, commit, on_empty, style, run.consumer
        )

    with Commit(spark, root) as commit:
        return create_small_df(
            spark, map_concurrently(spark, ingest_table, tables), _INGEST_RESULT_SCHEMA
        )


def ingest_infrastructure(
    spark: SparkSession, collections: Mapping[str, DataFrame], run: IngestRun
) -> DataFrame:
    """Flatten the document collections into snapshots and return the manifest.

    Documents missing a required field are written to the lake's quarantine zone instead.
    """
    root = run.root(spark)
    on_empty = OnEmpty.SKIP if run.dry_run else OnEmpty.HEADER
    style = CsvStyle(compressed=run.compressed)

    def ingest_collection(name: str) -> list[tuple]:
        collection = COLLECTIONS[name]
        staged = Staged(
            collections[name], documents=count("*"), **flat_row_counts(collection)
        )
        valid_df = staged.rows.filter(has_required_fields(collection))
        if collection is INCIDENTS:
            valid_df = replace_description_commas(valid_df)
        tables = flatten(collection, valid_df)

        def quarantine_invalid() -> int:
            quarantine = LakeTable(
                spark, root, INFRASTRUCTURE_SYSTEM, name, Zone.QUARANTINE
            )
            invalid_df = staged.rows.filter(~has_required_fields(collection))
            return quarantine.write(invalid_df, run.run_date, commit=commit)

        def write_table(table_name: str) -> IngestResult:
            target = LakeTable(spark, root, INFRASTRUCTURE_SYSTEM, table_name)
            result = write_table_snapshot(
                target,
                tables[table_name],
                run.run_date,
                commit,
                on_empty,
                style,
                run.consumer,
            )
            reconcile_row_counts(
                table_name, staged.metrics[table_name], result.filas_escritas
            )
            return result

        with staged:
            rejected_count, results = run_concurrently(
                spark,
                quarantine_invalid,
                lambda: map_concurrently(spark, write_table, tables),
            )
        document_count = staged.metrics["documents"]
        reconcile_row_counts(
            name, document_count, results[0].filas_escritas + rejected_count
        )
        return [
            (
                result.tabla,
                result.ruta,
                document_count,
                rejected_count,
                result.filas_escritas,
            )
            for result in results
        ]

    with Commit(spark, root) as commit:
        return create_small_df(
            spark,
            (
                row
                for rows in map_concurrently(spark, ingest_collection, collections)
                for row in rows
            ),
            "tabla string, ruta string, documentos bigint, rechazados bigint, filas bigint",
        )


INGEST_FUNCTIONS = {
    PASSENGER_SYSTEM: ingest_passengers,
    FLIGHT_SYSTEM: ingest_flights,
    INFRASTRUCTURE_SYSTEM: ingest_infrastructure,
}


def ingest_passenger_system(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Snapshot the passenger system into the lake at ``work_dir`` and return the manifest."""
    run = IngestRun(run_date, work_dir or new_folder(spark, "lake"))
    return ingest_passengers(
        spark, read_system_tables(spark, data_dir, PASSENGER_SYSTEM), run
    )


def ingest_flight_system(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Snapshot the flight system into the lake at ``work_dir`` and return the manifest."""
    run = IngestRun(run_date, work_dir or new_folder(spark, "lake"))
    return ingest_flights(
        spark, read_system_tables(spark, data_dir, FLIGHT_SYSTEM), run
    )


def ingest_infrastructure_system(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Flatten the three collections into the lake at ``work_dir`` and return the manifest."""
    run = IngestRun(run_date, work_dir or new_folder(spark, "lake"))
    return ingest_infrastructure(
        spark, read_tables_by_name(spark, data_dir, *COLLECTIONS), run
    )
