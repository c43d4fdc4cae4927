"""Predict flight delay and passenger no-show probabilities."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, date_diff, isnotnull, log, when

from taxiway import labels
from taxiway.functions.flights import is_active, is_delayed, peak_band, time_band
from taxiway.functions.times import hour_of_day, time_literal, utc_date
from taxiway.models.effects import PredictorWithEffects
from taxiway.models.predictor import (
    TRAIN_UNTIL,
    Predictor,
    categorical_feature,
    fit_logistic,
    positive_probability,
)
from taxiway.sources.dataset import read_table, read_tables
from taxiway.sources.scratch import new_folder
from taxiway.transforms.flights import join_active_flights


def _build_schedule_features() -> dict[str, Column]:
    return {
        "peak": categorical_feature(peak_band("hora_programada")),
        "band": categorical_feature(time_band("hora_programada")),
        "flight_type": categorical_feature("tipo"),
    }


def _build_operator_labels() -> dict[str, Column]:
    return {
        "airline": categorical_feature("ruc_aerolinea"),
        "route": categorical_feature("origen", "destino"),
        "aircraft": categorical_feature("placa_aeronave"),
    }


def _build_booking_features() -> dict[str, Column]:
    """Build features known at ticket issue. Numeric ones are log-scaled to dampen outliers."""
    price = col("precio").cast("double")
    lead_time_months = date_diff(utc_date("hora_programada"), "fecha_emision") / 30
    return {
        "is_paid": price > 0,
        "log_price": when(price > 0, log(price)).otherwise(0.0),
        "lead_time": asinh(lead_time_months),
        "hour": categorical_feature(hour_of_day("hora_programada")),
        "flight_type": categorical_feature("tipo"),
    }


FLIGHT_DELAY = PredictorWithEffects(
    Predictor(
        "retraso_vuelo",
        _build_schedule_features,
        fit_logistic,
        positive_probability,
        "0.5D",
    ),
    _build_operator_labels,
)
NO_SHOW = Predictor(
    "no_show",
    _build_booking_features,
    fit_logistic,
    positive_probability,
    fallback="0.5D",
)


def predict_flight_delay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train on flights before ``train_until`` and predict delay probability for later ones."""
    has_outcome = isnotnull("hora_real") | (col("estado") == labels.DELAYED)
    flights = (
        read_table(spark, data_dir, "vuelo")
        .filter(is_active() & has_outcome)
        .withColumn("es_retrasado", is_delayed().cast("int"))
    )
    is_train = col("hora_programada") < time_literal(train_until)
    model = FLIGHT_DELAY.train(
        flights.filter(is_train),
        col("es_retrasado"),
        work_dir or new_folder(spark, "models"),
    )
    scored = FLIGHT_DELAY.score(model, flights.filter(~is_train), "probabilidad")
    return scored.select("id", "es_retrasado", "probabilidad")


def predict_no_show(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train on tickets for past flights and predict no-show probability for later ones."""
    tickets, flights = read_tables(spark, data_dir, "ticket", "vuelo")
    boarding_status = col("estado_boarding")
    labeled_tickets = (
        join_active_flights(tickets, flights, "hora_programada", "tipo")
        .filter(boarding_status.isin(labels.BOARDED, labels.NO_SHOW))
        .withColumn("no_show", (boarding_status == labels.NO_SHOW).cast("int"))
    )
    is_train = col("hora_programada") < time_literal(train_until)
    model = NO_SHOW.train(
        labeled_tickets.filter(is_train),
        col("no_show"),
        work_dir or new_folder(spark, "models"),
    )
    scored = NO_SHOW.score(model, labeled_tickets.filter(~is_train), "probabilidad")
    return scored.select("id_ticket", "no_show", "probabilidad")
