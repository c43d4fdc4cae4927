"""Convert an externally populated lake, with one CSV file per table and date, to typed tables."""

import logging
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampType

from taxiway.functions.columns import empty_to_null
from taxiway.functions.times import parse_time
from taxiway.operators.frames import create_small_df
from taxiway.schemas import TABLES, TEXT
from taxiway.session import map_concurrently
from taxiway.sources.csv_records import CsvFile, read_split_csv
from taxiway.sources.dataset import SCHEMAS
from taxiway.sources.lake import LakeTable, Zone, list_raw_tables, reconcile_row_counts

logger = logging.getLogger(__name__)

# Tables whose timestamps arrive in the lake as free text and may therefore be invalid.
TEXT_TIMESTAMP_TABLES = ("vuelo", "incidencia")


def convert_uploads(spark: SparkSession, lake: str, destination: str) -> DataFrame:
    """Write every ``raw/SYSTEM/TABLE/DATE/TABLE.csv`` in a lake to the destination's typed zone.

    Source files are never modified, and each is split across tasks according to its size. A date
    partition becomes visible only after it is read back and its row count matches the file's
    record count; a rerun overwrites it. A malformed file fails the job with an error naming the
    file, and partitions already converted are kept.

    If a table has no free-text columns and its file starts without quotes, it is counted and
    converted in a single pass. If a multiline record is then found, that pass fails without
    publishing anything and the file is read again.

    Returns the row count, null count and exact sum of non-null values for each column of each
    converted table and date. Strings are summed by length, booleans as 1 or 0, dates as epoch days
    and timestamps as epoch microseconds.
    """

    def convert_upload(upload: tuple[LakeTable, date, str]) -> list[tuple]:
        source, day, path = upload
        csv_file = read_split_csv(
            spark, path, presume=not _may_hold_free_text(source.name)
        )
        try:
            return write_typed_table(csv_file, source, day, path)
        except SparkRuntimeException:
            if not csv_file.presumed:
                raise
        logger.warning("%s: not every line is a record, reading it again", path)
        return write_typed_table(read_split_csv(spark, path), source, day, path)

    def write_typed_table(
        csv_file: CsvFile, source: LakeTable, day: date, path: str
    ) -> list[tuple]:
        column_stats = []

        def verify_row_count(stored_df: DataFrame, _: int) -> None:
            column_stats.extend(compute_column_totals(stored_df))
            reconcile_row_counts(path, csv_file.records, column_stats[0][1])

        target = LakeTable(spark, destination, source.system, source.name, Zone.TYPED)
        target.write(
            cast_upload(csv_file.rows, source.name, path), day, verify=verify_row_count
        )
        logger.info("%s: %d records -> %s", path, csv_file.records, target.folder(day))
        return [(source.name, day, *stats) for stats in column_stats]

    uploads = [
        (table, *entry)
        for table in list_raw_tables(spark, lake)
        for entry in table.uploads().items()
    ]
    if not uploads:
        raise FileNotFoundError(f"{lake} holds no uploaded file")
    return create_small_df(
        spark,
        (
            row
            for rows in map_concurrently(spark, convert_upload, uploads)
            for row in rows
        ),
        "tabla string, fecha date, columna string, filas bigint, nulos bigint, suma decimal(38,2)",
    )


def cast_upload(raw_df: DataFrame, table: str, source_path: str) -> DataFrame:
    """Cast string columns to the types in the source table's schema, matching by name.

    Empty fields become null, and unknown columns and tables remain strings. Timestamps that are
    not free text may have fractional seconds and default to UTC. Except for free-text timestamps,
    any value that cannot be cast fails the job with an error that includes ``source_path``.
    """
    column_types = {field.name: field.dataType for field in SCHEMAS.get(table, [])}

    def cast_column(raw_value: Column, name: str) -> Column:
        data_type = column_types.get(name, TEXT)
        if not isinstance(data_type, TimestampType):
            value = raw_value.try_cast(data_type)
        elif table in TEXT_TIMESTAMP_TABLES:
            return parse_time(raw_value)
        else:
            candidates = (raw_value, concat(raw_value, lit("Z")))
            value = coalesce(
                *(
                    parse_time(candidate, allow_fraction=True)
                    for candidate in candidates
                )
            )
        error_message = concat(
            lit(f"{source_path}: {name} is not a {data_type.simpleString()}: "),
            raw_value,
        )
        return when(raw_value.isNotNull(), coalesce(value, raise_error(error_message)))

    return raw_df.select(
        *(
            cast_column(empty_to_null(_quoted_column(name)), name).alias(name)
            for name in raw_df.columns
        )
    )


def compute_column_totals(df: DataFrame) -> list[tuple]:
    """Return each column's name, row count, null count and sum, computed in a single scan."""
    values = [
        _as_number(_quoted_column(field.name), field.dataType) for field in df.schema
    ]
    sums = (zeroifnull(F.sum(value.cast("decimal(28,2)"))) for value in values)
    row_count, non_null_counts, totals = df.agg(
        count("*"), array(*map(count, values)), array(*sums)
    ).first()
    return [
        (name, row_count, row_count - non_null_count, total)
        for name, non_null_count, total in zip(
            df.columns, non_null_counts, totals, strict=True
        )
    ]


def _may_hold_free_text(table: str) -> bool:
    """Return whether a table is unknown or has unbounded text, where line breaks are likely."""
    return table not in TABLES or any(
        field.type == TEXT and not field.max_length for field in TABLES[table].fields
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, since CSV headers may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _as_number(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return length(value)
        case DateType():
            return unix_date(value)
        case TimestampType():
            return unix_micros(value)
    return value
