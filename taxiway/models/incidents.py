"""Predict incident repair time and classify incident type from the description."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnotnull,
    log,
    log1p,
    size,
    when,
)

from taxiway import labels
from taxiway.functions.incidents import affected_resource_ids
from taxiway.functions.times import MINUTE, elapsed_micros, time_literal
from taxiway.models.predictor import TRAIN_UNTIL, Predictor, get_feature_names
from taxiway.models.word_counts import WordCountClassifier
from taxiway.sources.dataset import read_table
from taxiway.sources.scratch import Staged, materialize, new_folder
from taxiway.transforms.documents import get_reported_incidents


def _build_incident_features() -> dict[str, Column]:
    """One-hot encode severity and type, and add the log-scaled count of affected resources.

    A null or unknown category sets no indicator, so it gets the mean.
    """
    known_categories = {
        "gravedad": labels.SEVERITY_WEIGHTS,
        "tipo_incidencia": labels.INCIDENT_TYPES,
    }
    indicators = {
        f"is_{category}": col(column).eqNullSafe(category).cast("double")
        for column, categories in known_categories.items()
        for category in categories
    }
    return {**indicators, "log_resources": log1p(size(affected_resource_ids()))}


def _fit_log_minutes(examples: DataFrame) -> PipelineModel | None:
    """Fit least squares to log duration; exponentiating estimates the median of a skewed duration.

    Using the mean of each feature combination, weighted by its row count, gives the same fit as
    using the individual rows.
    """
    features = get_feature_names(examples)
    group_means = examples.groupBy(*features).agg(
        avg(log("label")).alias("label"), count("*").alias("count")
    )
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(weightCol="count", regParam=1e-3, solver="normal"),
    ]
    with Staged(group_means) as train_df:
        return None if train_df.isEmpty() else Pipeline(stages=stages).fit(train_df)


REPAIR_TIME = Predictor(
    "tiempo_reparacion",
    _build_incident_features,
    _fit_log_minutes,
    lambda: exp("prediction"),
    fallback="CAST(NULL AS DOUBLE)",
)
INCIDENT_TYPE = WordCountClassifier("tipo_incidencia", "descripcion")


def predict_repair_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train on incidents closed before ``train_until`` and predict repair time for later ones."""
    repair_minutes = elapsed_micros("fecha_reporte", "fecha_cierre") / MINUTE
    incidents = get_reported_incidents(
        read_table(spark, data_dir, "incidencias")
    ).withColumn("minutos_reales", when(repair_minutes > 0, repair_minutes))
    cutoff = time_literal(train_until)
    train_df = incidents.filter(
        isnotnull("minutos_reales") & (col("fecha_cierre") < cutoff)
    )
    model = REPAIR_TIME.train(
        train_df, col("minutos_reales"), work_dir or new_folder(spark, "models")
    )
    test_df = incidents.filter(col("fecha_reporte") >= cutoff)
    scored = REPAIR_TIME.score(model, test_df, "minutos_previstos")
    return scored.select("id", "minutos_reales", "minutos_previstos")


def classify_incident_type(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train on descriptions reported before ``train_until`` and classify later incidents."""
    with_description = read_table(spark, data_dir, "incidencias").filter(
        col("descripcion") != ""
    )
    incidents = materialize(
        get_reported_incidents(
            with_description.select(
                "id", "descripcion", "tipo_incidencia", "fecha_reporte"
            )
        )
    )
    actual_type = col("tipo_incidencia")
    is_train = col("fecha_reporte") < time_literal(train_until)
    model = INCIDENT_TYPE.train(
        incidents.filter(is_train & actual_type.isin(*labels.INCIDENT_TYPES)),
        actual_type,
        work_dir or new_folder(spark, "models"),
    )
    scored = INCIDENT_TYPE.score(model, incidents.filter(~is_train), "tipo_previsto")
    return scored.select("id", "tipo_incidencia", "tipo_previsto")
