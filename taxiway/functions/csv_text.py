"""Strict parsing of individual CSV lines.

``from_csv`` tolerates malformed quoting and accepts many numeric formats. The loader must reject
such input and distinguish an unquoted empty field (null) from ``""`` (an empty string).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from taxiway.functions.columns import regexp_full_match
from taxiway.functions.times import DATE_PATTERN, parse_time
from taxiway.schemas import Field

INTEGER_PATTERN = r"-?\d{1,18}"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_PATTERN = rf"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"


def has_valid_quoting(line: Column) -> Column:
    """Return whether every field either has no quotes or is quoted with inner quotes doubled."""
    return regexp_full_match(line, _LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting(line), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. An unquoted empty field becomes null."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def cast_field(text: Column, field: Field) -> Column:
    """Cast a string to the field's type, returning null if it is too long or has an invalid format."""
    if isinstance(field.type, StringType):
        return (
            when(length(text) <= field.max_length, text) if field.max_length else text
        )
    if isinstance(field.type, TimestampType):
        return parse_time(text)
    return when(
        regexp_full_match(text, _get_field_pattern(field)), text.try_cast(field.type)
    )


def _get_field_pattern(field: Field) -> str:
    match field.type:
        case IntegralType():
            return (
                rf"-?\d{{1,{field.max_length}}}"
                if field.max_length
                else INTEGER_PATTERN
            )
        case DecimalType(precision=precision, scale=0):
            return rf"-?\d{{1,{precision}}}"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
        case DateType():
            return DATE_PATTERN
        case BooleanType():
            return "[01]"
    raise TypeError(f"CSV fields of type {field.type.simpleString()} are not supported")
