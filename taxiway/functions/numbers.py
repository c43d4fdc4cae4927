"""Exact arithmetic for reports, so that each metric is rounded only once."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    hll_sketch_agg,
    length,
    lit,
    lpad,
    nullif,
)

from taxiway.functions.columns import ColumnOrName, as_column


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer or amount to a decimal wide enough to sum without overflow."""
    return as_column(value).cast("decimal(30,2)")


def to_amount(value: ColumnOrName) -> Column:
    """Cast to the decimal type used to report monetary and weight totals."""
    return as_column(value).cast("decimal(20,2)")


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Divide and truncate the result toward zero."""
    return call_function("div", as_column(numerator), lit(denominator))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, *, per: int = 1, places: int = 2
) -> Column:
    """Return ``per * numerator / denominator`` rounded half away from zero; null on a zero divisor.

    Truncating the exact quotient to ``places + 1`` decimals keeps enough precision to round
    correctly. With doubles, floating-point error would decide how a tie such as 1.005 rounds.
    """
    scale = 10 ** (places + 1)
    scaled_quotient = integer_divide(
        to_wide_decimal(numerator) * (per * scale),
        nullif(to_wide_decimal(denominator), lit(0)),
    )
    return F.round(scaled_quotient, -1) / scale


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part, total, per=100)


def round_half_up(value: ColumnOrName, places: int = 2) -> Column:
    """Round a double half away from zero, ignoring small floating-point errors."""
    return F.round(F.round(value, 9), places)


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Zero-pad a non-negative number to ``width`` digits. Unlike ``lpad``, this never truncates."""
    digits = as_column(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch (at most 16 KB, 0.8% standard error)."""
    return hll_sketch_agg(value, lgConfigK=14)
