"""Top-N rows per group, where a group may span every partition.

Spark limits each partition to its local top N before a ranking window, but a group's task still
receives the results of all partitions. This module merges them in stages, as a tree reduction.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

# Number of partitions, or buckets from the previous stage, merged into one bucket.
FAN_IN = 16

_HOT_KEY_COLUMN = "_heat"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    ``order`` must have no ties. Null keys form their own group. The result does not depend on the
    partitioning. The number of buckets is derived from ``spark.sql.shuffle.partitions``, so this
    suits the output of a join or an aggregation.
    """
    rank = row_number().over(Window.partitionBy(*keys, _HOT_KEY_COLUMN).orderBy(*order))
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn(_HOT_KEY_COLUMN, spark_partition_id())
    while True:
        num_buckets = math.ceil(num_buckets / FAN_IN)
        df = df.withColumn(
            _HOT_KEY_COLUMN, col(_HOT_KEY_COLUMN) % num_buckets
        ).withColumn("rank", rank)
        df = df.filter(col("rank") <= n)
        if num_buckets == 1:
            return df.drop(_HOT_KEY_COLUMN)
