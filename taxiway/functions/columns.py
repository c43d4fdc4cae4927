"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def map_value(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``value`` in ``mapping``, returning ``default`` for null or unmapped values."""
    column = as_column(value)
    return first_match(
        ((column == key, result) for key, result in mapping.items()), default
    )


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. CSV and the document store use them for missing values."""
    return nullif(text, lit(""))


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Compare two structs null-safely and return a sorted, comma-separated list of differing fields."""
    return concat_ws(
        ",",
        *(
            when(~left[name].eqNullSafe(right[name]), name)
            for name in sorted(field_names)
        ),
    )
