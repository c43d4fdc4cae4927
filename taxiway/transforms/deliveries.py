"""Parse and validate the raw lines of delivered CSV and JSON Lines files.

Invalid lines are rejected rather than loaded with nulls. Each gets a reject reason, ``motivo``,
and keeps its source file and line number so that the sender can fix it. Validation is stateless
and row-level, so it works in both batch and streaming jobs.
"""

from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from taxiway.functions.columns import any_of, first_match, map_value
from taxiway.functions.csv_text import split_fields, cast_field, unquote
from taxiway.functions.incidents import FLIGHT_IDS, RESOURCE_IDS
from taxiway.operators.frames import evaluate_once
from taxiway.schemas import INCIDENTS, TABLES, Collection, Field, Table
from taxiway.sources.dataset import read_table
from taxiway.sources.documents import with_parsed_document

# The tables that are routinely delivered as CSV files.
DELIVERED_TABLES = tuple(
    TABLES[name]
    for name in (
        "ticket",
        "checkin",
        "equipaje",
        "empleado",
        "tripulacion",
        "operativo_tierra",
        "opera_tripulacion",
    )
)

LINE_KEY = ("archivo", "linea")
DELIVERY_ORDER = ("fecha_entrega", *LINE_KEY)
QUARANTINE_COLUMNS = (*LINE_KEY, "tabla", "texto", "motivo")
QUARANTINE_SCHEMA = (
    "archivo string, linea bigint, tabla string, texto string, motivo string"
)

# Placeholder column name for findings that apply to the whole row.
WHOLE_ROW = "*"


class RejectReason(StrEnum):
    """The reason a line was rejected. If several apply, the first takes precedence."""

    FORMAT = "formato"
    NULL = "nulo"
    TYPE = "tipo"
    LENGTH = "longitud"
    KEY = "clave"


class BadLineError(ValueError):
    """Raised when a strict load encounters an invalid line."""


def filter_data_lines(lines: DataFrame, *specs: Table | Collection) -> DataFrame:
    """Return the lines of the given tables or collections, excluding CSV headers."""
    csv_names = [spec.name for spec in specs if isinstance(spec, Table)]
    json_names = [spec.name for spec in specs if isinstance(spec, Collection)]
    table = col("tabla")
    is_data = (col("linea") > 1) | _is_malformed(lines)
    return lines.filter((table.isin(csv_names) & is_data) | table.isin(json_names))


def _is_malformed(lines: DataFrame) -> Column:
    """Check whether a multiline reader flagged the line as one it could not reassemble.

    Such a line is neither a header nor a valid record.
    """
    return col("malformado") if "malformado" in lines.columns else lit(False)


def with_csv_fields(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the tables' data lines with ``campos``: the still-quoted fields, null if malformed."""
    field_count = map_value(
        "tabla", {table.name: len(table.fields) for table in tables}
    )
    split_df = filter_data_lines(lines, *tables).withColumn(
        "campos", split_fields(col("texto"))
    )
    is_well_formed = (size("campos") == field_count) & ~_is_malformed(lines)
    return evaluate_once(split_df, campos=when(is_well_formed, col("campos")))


def map_fields(
    tables: Sequence[Table], func: Callable[[Column, Field], Column]
) -> Column:
    """Build an array of ``func(text, field)`` results, using the schema of each line's table.

    This iterates over ``campos``. With a separate expression for every field of every table,
    codegen would produce a method too large for the JVM to compile and run several times slower.
    """

    def map_table_fields(table: Table) -> Column:
        def apply(text: Column, position: Column) -> Column:
            return map_value(
                position, dict(enumerate(func(text, field) for field in table.fields))
            )

        return transform(transform("campos", unquote), apply)

    return map_value("tabla", {table.name: map_table_fields(table) for table in tables})


def get_field_errors(tables: Sequence[Table]) -> Column:
    """Return the validation error for each field in ``campos``, or null for valid fields."""
    return map_fields(
        tables,
        lambda text, field: _get_field_error(text, cast_field(text, field), field),
    )


def get_reject_reason(field_errors: Column) -> Column:
    """Return the reject reason for a line from ``with_csv_fields``, or null if it is valid."""
    field_cases = [
        (array_contains(field_errors, reason.value), reason.value)
        for reason in (RejectReason.NULL, RejectReason.TYPE, RejectReason.LENGTH)
    ]
    return first_match([(isnull("campos"), RejectReason.FORMAT.value), *field_cases])


def _get_field_error(text: Column, typed_value: Column, field: Field) -> Column:
    cast_error = (
        RejectReason.LENGTH if isinstance(field.type, StringType) else RejectReason.TYPE
    )
    null_error = RejectReason.NULL.value if field.required else None
    return when(isnull(text), null_error).when(isnull(typed_value), cast_error.value)


def validate_lines(lines: DataFrame, spec: Table | Collection) -> DataFrame:
    """Validate the data lines of a table or collection, adding typed columns and ``motivo``.

    Decimal fields in JSON documents may hold any number, so they are returned as strings.
    """
    if isinstance(spec, Collection):
        return _validate_documents(lines, spec)
    return _validate_csv_records(lines, spec)


def _validate_csv_records(lines: DataFrame, table: Table) -> DataFrame:
    raw_columns = {}
    typed_columns = {}
    field_errors = []
    for position, field in enumerate(table.fields):
        raw_name = f"campo_{position}"
        raw_columns[raw_name] = unquote(get("campos", position))
        typed_columns[field.name] = cast_field(col(raw_name), field)
        field_errors.append(_get_field_error(col(raw_name), col(field.name), field))
    parsed_df = evaluate_once(
        with_csv_fields(lines, [table]).withColumns(raw_columns), **typed_columns
    )
    validated_df = evaluate_once(parsed_df, faults=array(*field_errors))
    return validated_df.select(
        *lines.columns, get_reject_reason(col("faults")).alias("motivo"), *typed_columns
    )


def _validate_documents(lines: DataFrame, collection: Collection) -> DataFrame:
    collection_lines = filter_data_lines(lines, collection)
    parsed_df = with_parsed_document(
        collection_lines, "texto", collection.schema, decimals_as_text=True
    )
    is_incomplete = any_of(isnull(f"documento.{name}") for name in collection.required)
    reason = when(isnull("documento"), RejectReason.FORMAT.value).when(
        is_incomplete, RejectReason.NULL.value
    )
    return parsed_df.select(*lines.columns, reason.alias("motivo"), "documento.*")


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines with their delivery order columns and typed values."""
    return validated_df.filter(isnull("motivo")).drop("tabla", "texto", "motivo")


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine schema."""
    return validated_df.filter(isnotnull("motivo")).select(*QUARANTINE_COLUMNS)


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise ``BadLineError`` for the first rejected line, if any."""
    first = rejected_df.orderBy(*LINE_KEY).select(*LINE_KEY, "motivo").first()
    if first is not None:
        raise BadLineError(f"{first.archivo}, line {first.linea}: {first.motivo}")


def parse_valid_rows(
    lines: DataFrame, spec: Table | Collection, *, strict: bool = False
) -> DataFrame:
    """Parse valid lines into typed rows. With ``strict``, raise on any invalid line."""
    validated_df = validate_lines(lines, spec)
    if strict:
        raise_if_rejected(select_rejected(validated_df))
    return select_accepted(validated_df)


def parse_csv_ignoring_quotes(lines: DataFrame, table: Table) -> DataFrame:
    """Parse CSV lines without quote handling, casting integers and leaving the rest as strings.

    ``desplazada`` flags lines whose field count does not match the schema, so columns may shift.
    """
    split_df = filter_data_lines(lines, table).select(
        *LINE_KEY, split("texto", ",").alias("pieces")
    )
    columns = {}
    for position, field in enumerate(table.fields):
        raw_value = get("pieces", position)
        is_integer = isinstance(field.type, IntegralType)
        columns[field.name] = cast_field(raw_value, field) if is_integer else raw_value
    return split_df.withColumns(
        {
            **columns,
            "campos": size("pieces"),
            "desplazada": size("pieces") != len(columns),
        }
    ).drop("pieces")


def get_crew_roster(lines: DataFrame) -> DataFrame:
    """Return the distinct (employee, flight) pairs in the delivered rosters."""
    roster_table = TABLES["opera_tripulacion"]
    return (
        parse_valid_rows(lines, roster_table).select(*roster_table.columns).distinct()
    )


def csv_typed_load(
    spark: SparkSession, data_dir: str, *, table: str = "checkin", strict: bool = False
) -> DataFrame:
    """Load a table's delivered CSV lines into typed columns, mapping fields by position."""
    valid_df = parse_valid_rows(
        read_table(spark, data_dir, "archivo_linea"), TABLES[table], strict=strict
    )
    return valid_df.drop("fecha_entrega")


def csv_lake_scan(
    spark: SparkSession, data_dir: str, *, table: str = "empleado"
) -> DataFrame:
    """Read delivered CSV lines with a naive comma split, flagging those with shifted columns."""
    return parse_csv_ignoring_quotes(
        read_table(spark, data_dir, "archivo_linea"), TABLES[table]
    )


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered incident line into its fields, flagging unparseable lines."""
    return validate_lines(
        read_table(spark, data_dir, "archivo_linea"), INCIDENTS
    ).select(
        *LINE_KEY,
        (~col("motivo").eqNullSafe(RejectReason.FORMAT.value)).alias("legible"),
        *TABLES["incidencia"].columns,
        col(RESOURCE_IDS).alias("recursos"),
        col(FLIGHT_IDS).alias("vuelos"),
    )
