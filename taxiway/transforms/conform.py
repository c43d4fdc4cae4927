"""Conform the data lake's string columns and both flight schema variants to the declared schemas."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, raise_error, when
from pyspark.sql.types import StringType, TimestampType

from taxiway.functions.columns import empty_to_null
from taxiway.functions.times import parse_time
from taxiway.operators.frames import collect_distinct_dates, evaluate_once
from taxiway.schemas import FLIGHT_ALIASES, INFRASTRUCTURE_SYSTEM, TABLES, Field, Table
from taxiway.sources.dataset import read_table
from taxiway.sources.folders import save_result
from taxiway.sources.scratch import new_folder

# All flight columns except the id.
FLIGHT_ATTRIBUTES = TABLES["vuelo"].columns[1:]


def with_parsed_times(df: DataFrame, *columns: str) -> DataFrame:
    """Parse any string columns among ``columns`` as timestamps. Invalid values become null."""
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return (
        evaluate_once(df, **{name: parse_time(name) for name in string_cols})
        if string_cols
        else df
    )


def normalize_flight_columns(flights_df: DataFrame) -> DataFrame:
    """Coalesce aliased columns into their declared names, for either schema variant or a mix."""
    for name, alias in FLIGHT_ALIASES.items():
        if alias in flights_df.columns:
            source_cols = [
                column for column in (name, alias) if column in flights_df.columns
            ]
            flights_df = flights_df.withColumn(name, coalesce(*source_cols)).drop(alias)
    return flights_df


def typed_flights(flights_df: DataFrame) -> DataFrame:
    """Normalize flight column names and parse any timestamps stored as strings."""
    return with_parsed_times(
        normalize_flight_columns(flights_df), "hora_programada", "hora_real"
    )


def to_flight_table(flights_df: DataFrame) -> DataFrame:
    """Apply ``typed_flights`` and select only the declared columns, in schema order."""
    return typed_flights(flights_df).select(*TABLES["vuelo"].columns)


def cast_snapshot(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast a raw snapshot to the table's declared schema, matching columns by name.

    Sources store some timestamps as free text, so invalid timestamps become null. Any other cast
    failure indicates a corrupt file and fails the job. CSV doesn't distinguish null from an empty
    string, so an empty field in a required string column is treated as an empty string.
    """
    df = normalize_flight_columns(raw_df) if table.name == "vuelo" else raw_df
    return df.select(
        *(_cast_or_raise(table, field).alias(field.name) for field in table.fields)
    )


def _cast_or_raise(table: Table, field: Field) -> Column:
    if isinstance(field.type, StringType):
        return coalesce(field.name, lit("")) if field.required else col(field.name)
    if isinstance(field.type, TimestampType):
        # Only the relational systems store native timestamps, which may have fractional seconds.
        return parse_time(
            field.name, allow_fraction=table.system != INFRASTRUCTURE_SYSTEM
        )
    raw_value = empty_to_null(field.name)
    error_prefix = lit(
        f"{table.name}.{field.name} is not a {field.type.simpleString()}: "
    )
    return when(
        raw_value.isNotNull(),
        coalesce(
            raw_value.try_cast(field.type), raise_error(concat(error_prefix, raw_value))
        ),
    )


def list_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return collect_distinct_dates(snapshots_df, "fecha_snapshot")


def get_snapshot(snapshots_df: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the snapshot for one date. Filtering on a literal lets the scan prune the others."""
    return snapshots_df.filter(col("fecha_snapshot") == lit(snapshot_date))


def get_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the most recent snapshot."""
    return get_snapshot(
        snapshots_df, snapshots_df.agg(F.max("fecha_snapshot")).first()[0]
    )


def conform_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Conform snapshot rows to the flight schema, flagging bad timestamps in ``hora_invalida``."""
    typed_df = typed_flights(
        snapshots_df.withColumn("has_actual", empty_to_null("hora_real").isNotNull())
    )
    has_invalid_time = isnull("hora_programada") | (
        col("has_actual") & isnull("hora_real")
    )
    return typed_df.select(
        "id",
        "fecha_snapshot",
        *FLIGHT_ATTRIBUTES,
        has_invalid_time.alias("hora_invalida"),
    )


def conform_flights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all flight snapshots to one typed table, partitioned by snapshot date."""
    return save_result(
        conform_snapshots(read_table(spark, data_dir, "vuelo_lake")),
        f"{work_dir or new_folder(spark, 'conform')}/vuelo",
        partitionBy="fecha_snapshot",
    )
