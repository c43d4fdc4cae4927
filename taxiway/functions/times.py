"""Timestamp parsing, arithmetic and formatting.

Spark's ``hour``, ``to_date`` and ``date_format`` depend on the session time zone. These functions
use epoch time instead, so results are the same in every session. Durations are integer
microseconds, which keeps sums and comparisons exact.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    transform,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampType

from taxiway.functions.columns import ColumnOrName, as_column, regexp_full_match

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_DATETIME_PATTERN = DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_time(text: ColumnOrName, *, allow_fraction: bool = False) -> Column:
    """Parse a timestamp such as ``2026-03-01T06:05:00Z`` or ``2026-03-01 01:05:00-05:00``.

    Return null for any other format and for invalid dates or times.
    """
    column = as_column(text)
    pattern = (
        _DATETIME_PATTERN
        + (_FRACTION_PATTERN if allow_fraction else "")
        + _OFFSET_PATTERN
    )
    return when(regexp_full_match(column, pattern), column.try_cast(TimestampType()))


def time_literal(value: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC rather than local time."""
    return lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(instant: ColumnOrName, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def period_number(instant: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp.

    ``period_micros`` must be a multiple of ``SECOND``.
    """
    return floor(unix_seconds(instant) / (period_micros // SECOND))


def period_start(instant: ColumnOrName, period_micros: int) -> Column:
    """Floor a timestamp to the start of its period, e.g. the UTC hour for ``HOUR``."""
    return timestamp_micros(period_number(instant, period_micros) * period_micros)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def ceil_to_utc_date(instant: ColumnOrName) -> Column:
    """Return the first date whose 00:00 UTC is at or after the timestamp."""
    return utc_date(add_micros(instant, DAY - 1))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)


def dates_between(start_date: Column | date, end_date: Column | date) -> Column:
    """Return the inclusive date range as an array; null, not descending, if the range is empty."""
    start, end = lit(start_date), lit(end_date)
    epoch_days = sequence(unix_date(start), unix_date(end))
    return when(start <= end, transform(epoch_days, date_from_unix_date))


def _to_utc_ntz(instant: ColumnOrName) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def hour_of_day(instant: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the hour (0 to 23) in a named time zone or at a UTC offset such as ``-05:00``."""
    if zone == "UTC":
        return pmod(period_number(instant, HOUR), lit(24)).cast("int")
    return hour(convert_timezone(lit("UTC"), lit(zone), _to_utc_ntz(instant)))


def iso_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``2026-04-25T06:15:00Z``, with fractional seconds if non-zero."""
    return concat(translate(_to_utc_ntz(instant).cast("string"), " ", "T"), lit("Z"))


def offset_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``2026-04-25 06:15:00+00:00``, with fractional seconds if non-zero."""
    return concat(_to_utc_ntz(instant).cast("string"), lit("+00:00"))
