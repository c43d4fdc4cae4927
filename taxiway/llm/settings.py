"""Spark session configuration that controls the operators' memory usage."""

from pyspark.sql import SparkSession

_MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several copies of a batch outside the JVM heap. Plans
    are evaluated lazily, so the setting is not restored afterwards.
    """
    if spark.conf.get(_MAX_BATCH_BYTES, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES, str(4_000_000))
