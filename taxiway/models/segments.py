"""Segment passengers by flight frequency, ticket price and booking lead time."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    date_diff,
    lit,
    log,
    stddev_pop,
)

from taxiway.functions.times import utc_date
from taxiway.session import map_concurrently
from taxiway.sources.dataset import read_tables
from taxiway.sources.scratch import Staged
from taxiway.transforms.flights import get_traveled_tickets

FEATURES = ("log_viajes", "log_precio", "dias_antelacion")
NUM_SEGMENTS = 4
NUM_RESTARTS = 4

# A standard deviation this small is floating-point error, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def build_travel_features(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each passenger who traveled on a paid ticket."""
    paid_tickets = tickets.filter(col("precio") > 0)
    return (
        get_traveled_tickets(
            paid_tickets, flights, utc_date("hora_programada").alias("flight_date")
        )
        .groupBy("id_persona")
        .agg(
            log(count("*")).alias("log_viajes"),
            avg(log("precio")).alias("log_precio"),
            avg(date_diff("flight_date", "fecha_emision")).alias("dias_antelacion"),
        )
    )


def with_segments(
    df: DataFrame, features: Sequence[str], num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add ``segmento``, the index of the nearest k-means centroid on standardized features.

    Segments are numbered in sorted centroid order, so IDs are comparable between runs.
    """
    staged = Staged(
        df,
        rows=count("*"),
        **{f"mean_{name}": avg(name) for name in features},
        **{f"deviation_{name}": stddev_pop(name) for name in features},
    )
    if not staged.metrics["rows"]:
        return staged.rows.withColumn("segmento", lit(0))

    def standardize(name: str) -> Column:
        mean = staged.metrics[f"mean_{name}"]
        stddev = staged.metrics[f"deviation_{name}"]
        return (col(name) - mean) / stddev if stddev > _CONSTANT_TOLERANCE else lit(0.0)

    scaled_features = [standardize(name) for name in features]
    distances = array(
        *(
            sum(
                (x - c) * (x - c)
                for x, c in zip(scaled_features, centroid, strict=True)
            )
            for centroid in _fit_centroids(staged.rows, scaled_features, num_segments)
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return staged.rows.withColumn("segmento", nearest_index.cast("int"))


def _fit_centroids(
    df: DataFrame, scaled_features: list[Column], num_segments: int
) -> list[list[float]]:
    """Return the sorted centroids from the lowest-cost of several k-means runs.

    All points are used, with duplicates aggregated into one weighted point.
    """
    points = df.groupBy(array(*scaled_features).alias("point")).count()
    staged = Staged(points.orderBy("point"), points=count("*"))
    with staged as points_df:
        if staged.metrics["points"] <= num_segments:
            # MLlib cannot fit this case. The exact optimum is one centroid per distinct point.
            return sorted(row.point for row in points_df.take(num_segments))
        train_df = points_df.select(
            array_to_vector(col("point")).alias("features"), "count"
        )

        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=num_segments,
                weightCol="count",
                seed=seed,
                initSteps=num_segments,
                maxIter=60,
                tol=0.005,
            ).fit(train_df)

        models = map_concurrently(df.sparkSession, fit, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's travel features and assign one of four segments."""
    return with_segments(
        build_travel_features(*read_tables(spark, data_dir, "ticket", "vuelo")),
        FEATURES,
    )
