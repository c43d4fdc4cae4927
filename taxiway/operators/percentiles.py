"""Exact percentiles without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Here the values
are counted and ranked at two levels, buckets within a group and values within a bucket, which
reduces a percentile to a weighted sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from taxiway.functions.numbers import integer_divide


def build_ranked_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Count each distinct row as ``size`` and rank by the integer ``value_col`` within each group.

    Rows with a non-null ``value_col`` also get ``below``, the number of values ranked before
    theirs, and their group's ``total`` and ``mean``. The input is scanned once. A window partition
    holds at most one group's buckets, or one bucket's distinct rows.
    """
    size = col("size")
    histogram = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "group": struct(*group_cols),
                "bucket": integer_divide(value_col, bucket_width),
            }
        )
    )
    group_window = Window.partitionBy("group")
    bucket_stats = (
        histogram.groupBy("group", "bucket")
        .agg(
            F.sum(when(isnotnull(value_col), size)).alias("size"),
            F.sum(size.cast("double") * col(value_col)).alias("mass"),
        )
        .select(
            "group",
            "bucket",
            (F.sum(size).over(group_window.orderBy("bucket")) - size).alias("below"),
            F.sum(size).over(group_window).alias("total"),
            (F.sum("mass").over(group_window) / F.sum(size).over(group_window)).alias(
                "mean"
            ),
        )
    )
    bucket_window = (
        Window.partitionBy("group", "bucket")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        histogram.join(bucket_stats, ["group", "bucket"], "left")
        .withColumn("below", col("below") + F.sum(size).over(bucket_window) - size)
        .drop("group", "bucket")
    )


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``build_ranked_histogram`` output into a linearly interpolated decimal percentile.

    Positions are in hundredths of a rank. A row has weight 1 if its rank range contains the target
    position. The weight decreases linearly with distance, reaching 0 at one full rank.
    """
    target_position = (col("total") - 1) * percent
    first_position = col("below") * 100
    last_position = first_position + (col("size") - 1) * 100
    distance = greatest(
        first_position - target_position, target_position - last_position, lit(0)
    )
    weight = greatest(100 - distance, lit(0)).cast("decimal(3,0)") * expr("0.01")
    return F.sum(col(value_col) * weight)


def population_stddev(value_col: str) -> Column:
    """Aggregate ``build_ranked_histogram`` output into the population standard deviation."""
    deviation = col(value_col) - col("mean")
    return sqrt(F.sum(deviation * deviation * col("size")) / F.max("total"))
