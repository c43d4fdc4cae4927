"""Read and write UTF-8 CSV files with a header and minimal quoting, preserving free text."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnull,
    lit,
    replace,
    when,
)
from pyspark.sql.types import BooleanType, StructField, TimestampType

from taxiway.functions.times import iso_text
from taxiway.schemas import TEXT, make_struct
from taxiway.sources.folders import write_output

# Multiline CSV files are not splittable, so this caps the input size of each read task.
RECORDS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class CsvStyle:
    """CSV formatting options.

    ``quote_empty`` writes empty strings as ``""`` to distinguish them from null.

    ``compressed`` writes the same content as ``.csv.gz``. This does not reduce parallelism, since
    each part file is read by a single task either way.
    """

    time_text: Callable[[Column], Column] = iso_text
    quote_empty: bool = False
    compressed: bool = False


PLAIN_STYLE = CsvStyle()
LOSSLESS_STYLE = CsvStyle(quote_empty=True)


def write_csv(
    rows: DataFrame,
    folder: str,
    style: CsvStyle = PLAIN_STYLE,
    verify: Callable[[str, int], None] | None = None,
) -> int:
    """Write CSV part files with ``write_output`` and return the record count.

    Booleans are written as 1 and 0. An empty DataFrame produces a single header-only file.
    """
    return write_output(
        rows.select(*(_format_field(field, style) for field in rows.schema)),
        folder,
        "csv",
        verify,
        emptyValue='""' if style.quote_empty else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_CSV_OPTIONS,
        **(_GZIP_OPTIONS if style.compressed else {}),
    )


def read_csv(
    spark: SparkSession, path: str | list[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with every field as a string and unquoted empty fields as null.

    Column names come from the header, which must match ``columns`` if given. A record with the
    wrong number of fields fails the read.
    """
    # The default nullValue would also turn quoted empty fields into null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=null_sentinel,
        **_CSV_OPTIONS,
    )
    if columns is not None:
        reader = reader.schema(make_struct(**dict.fromkeys(columns, TEXT)))
    return reader.csv(path)


def format_as_text(rows: DataFrame, style: CsvStyle = PLAIN_STYLE) -> DataFrame:
    """Cast every column to a string, using the same formatting as ``write_csv``."""
    return rows.select(
        *(_format_field(field, style).cast("string") for field in rows.schema)
    )


def format_csv_record(columns: Sequence[str]) -> Column:
    """Serialize string columns to a record as ``write_csv`` does, without the line terminator."""

    def quote_if_needed(name: str) -> Column:
        value = coalesce(name, lit(""))
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike('[,"\r\n]'), quoted).otherwise(value)

    return concat_ws(",", *map(quote_if_needed, columns))


def count_empty_fields(columns: Sequence[str]) -> Column:
    """Return an aggregate that counts the empty (null) fields in rows from ``read_csv``."""
    return sum((count_if(isnull(name)) for name in columns), lit(0))


def _format_field(field: StructField, style: CsvStyle) -> Column:
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, TimestampType):
        return style.time_text(column).alias(field.name)
    if isinstance(field.dataType, BooleanType):
        return column.cast("int")
    return column
