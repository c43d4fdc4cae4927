"""Value-level reconciliation between the source systems and the lake.

Ingestion only compares row counts, which would miss a shifted column or lost sub-second precision.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64, zeroifnull

from taxiway.functions.columns import empty_to_null
from taxiway.functions.numbers import to_wide_decimal
from taxiway.operators.frames import create_empty_df, union_all
from taxiway.plans.ingest import IngestRun, ingest_flights, ingest_passengers
from taxiway.schemas import FLIGHT_SYSTEM, PASSENGER_SYSTEM, TABLES
from taxiway.session import run_concurrently
from taxiway.sources.dataset import RUN_DATE, read_system_tables
from taxiway.sources.lake import LakeTable
from taxiway.sources.scratch import new_folder
from taxiway.transforms.conform import cast_snapshot


def compare_with_lake(
    sources: Mapping[str, DataFrame], root: str, day: date
) -> DataFrame:
    """Compare each source table with its raw snapshot for ``day``.

    Return both row counts and whether the contents match. Each side is reduced to a sum of row
    hashes, so no data rows are shuffled. Empty strings are treated as null, since CSV does not
    distinguish them.
    """

    def compare_table(name: str) -> DataFrame:
        table_spec = TABLES[name]
        source_df = sources[name]
        table = LakeTable(source_df.sparkSession, root, table_spec.system, name)
        if day in table.dates():
            lake_df = cast_snapshot(table.read(day, source_df.schema), table_spec)
        else:
            lake_df = create_empty_df(source_df.sparkSession, table_spec.schema)
        in_lake = col("in_lake")
        hash_col = col("hash")
        checksum_diff = zeroifnull(F.sum(when(in_lake, hash_col).otherwise(-hash_col)))
        hashes = _hashes(source_df.select(*table_spec.columns), False).union(
            _hashes(lake_df, True)
        )
        return hashes.agg(
            lit(name).alias("tabla"),
            count_if(~in_lake).alias("filas_fuente"),
            count_if(in_lake).alias("filas_lago"),
            (checksum_diff == 0).alias("iguales"),
        )

    return union_all(map(compare_table, sources))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, treating empty strings as null. Its sum is a table checksum."""
    # xxhash64 skips nulls, so hash each column separately first to preserve its position.
    columns = (
        empty_to_null(name) if dtype == "string" else name for name, dtype in df.dtypes
    )
    return to_wide_decimal(xxhash64(*map(xxhash64, columns)))


def _hashes(df: DataFrame, in_lake: bool) -> DataFrame:
    return df.select(row_hash(df).alias("hash"), lit(in_lake).alias("in_lake"))


def ingest_reconciliation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest both relational systems and reconcile the lake's values against the sources."""
    run = IngestRun(run_date, work_dir or new_folder(spark, "lake"))
    passenger_tables = read_system_tables(spark, data_dir, PASSENGER_SYSTEM)
    flight_tables = read_system_tables(spark, data_dir, FLIGHT_SYSTEM)
    run_concurrently(
        spark,
        lambda: ingest_passengers(spark, passenger_tables, run),
        lambda: ingest_flights(spark, flight_tables, run),
    )
    return compare_with_lake(
        passenger_tables | flight_tables, run.destination, run_date
    )
