"""Rollups whose subtotal rows are labelled rather than null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, grouping_id, when

ALL = "*"


def with_subtotals(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Roll up ``aggregates`` over the string columns ``group_cols``, including the grand total.

    ``nivel`` is the number of columns a row is grouped by. The rolled-up columns contain ``*``.
    """
    level = (len(group_cols) - bit_count(grouping_id())).alias("nivel")
    totals = df.rollup(*group_cols).agg(
        level, *(expr.alias(name) for name, expr in aggregates.items())
    )
    labelled_cols = [
        when(col("nivel") > depth, col(key)).otherwise(ALL).alias(key)
        for depth, key in enumerate(group_cols)
    ]
    return totals.select("nivel", *labelled_cols, *aggregates)
