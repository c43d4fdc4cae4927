"""Helpers to create, union and deduplicate DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job manifest, without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions against it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in ascending order. The date range bounds their number."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters reuse their values.

    Predicate pushdown inlines projected expressions into the filter, which parses the same text
    once per reference. Spark cannot push such a filter through a generator.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(computed)))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(
        rows, key, min_by(_non_key_struct(rows, key), struct(*order))
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(
        rows, key, max_by(_non_key_struct(rows, key), struct(*order))
    )


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in key))


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = rows.groupBy(*key).agg(agg_expr.alias("_chosen"))
    return deduplicated.select(
        *(name if name in key else f"_chosen.{name}" for name in rows.columns)
    )
