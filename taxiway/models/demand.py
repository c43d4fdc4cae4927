"""Forecast hourly check-ins from daily and weekly seasonality."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from taxiway.functions.numbers import integer_divide
from taxiway.functions.times import HOUR, elapsed_micros, utc_midnight, add_micros
from taxiway.operators.frames import create_small_df
from taxiway.sources.dataset import PERIOD_START, read_table

TRAINING_WEEKS = 6


def count_hourly_checkins(
    checkins: DataFrame, first_day: date, weeks: int
) -> DataFrame:
    """Count check-ins per ``hour`` offset from 00:00 UTC on ``first_day``, over whole weeks."""
    start, end = (
        utc_midnight(lit(day))
        for day in (first_day, first_day + timedelta(weeks=weeks))
    )
    return (
        checkins.filter((col("fecha_hora") >= start) & (col("fecha_hora") < end))
        .groupBy(
            integer_divide(elapsed_micros(start, "fecha_hora"), HOUR).alias("hour")
        )
        .count()
    )


def fit_weekly_profile(history: np.ndarray) -> np.ndarray:
    """Estimate the count for each hour of the week from counts by week, weekday and hour.

    Adds hour-of-day, weekday and interaction effects to the overall mean. Each effect is shrunk
    according to its week-to-week variance, so sparse data gives a flatter forecast.
    """
    residual = history - history.mean(axis=(1, 2), keepdims=True)
    hour_effect = residual.mean(axis=1, keepdims=True)
    weekday_effect = residual.mean(axis=2, keepdims=True)
    effects = (hour_effect, weekday_effect, residual - hour_effect - weekday_effect)
    return np.maximum(
        history.mean() + sum(map(_shrink_mean_effect, effects)), 0
    ).ravel()


def _shrink_mean_effect(effect_per_week: np.ndarray) -> np.ndarray:
    """Return the mean effect, shrunk by the fraction attributable to noise (James-Stein)."""
    weeks = len(effect_per_week)
    mean = effect_per_week.mean(axis=0)
    noise_variance = effect_per_week.var(axis=0).mean() / max(weeks - 1, 1)
    mean_square = np.square(mean).mean()
    return (
        mean * (1 - noise_variance / mean_square)
        if mean_square > noise_variance
        else np.zeros_like(mean)
    )


def forecast_week(
    checkins: DataFrame, first_day: date, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return forecast and actual hourly counts for the week starting on ``first_day``.

    Trains on the preceding ``weeks`` weeks. Spark aggregates the check-ins to one count per hour;
    only that short series is collected and fitted on the driver.
    """
    history = np.zeros((weeks, 7, 24))
    for hour, count in count_hourly_checkins(
        checkins, first_day - timedelta(weeks=weeks), weeks
    ).collect():
        history.flat[hour] = count
    forecast = create_small_df(
        checkins.sparkSession,
        enumerate(fit_weekly_profile(history)),
        "hour bigint, previstos double",
    )
    return forecast.join(
        count_hourly_checkins(checkins, first_day, 1), "hour", "left"
    ).select(
        add_micros(utc_midnight(lit(first_day)), col("hour") * HOUR).alias("hora"),
        zeroifnull("count").alias("reales"),
        "previstos",
    )


def forecast_checkin_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = PERIOD_START + timedelta(weeks=TRAINING_WEEKS),
) -> DataFrame:
    """Forecast a week of hourly check-ins from the previous six weeks, for peak-hour staffing."""
    return forecast_week(read_table(spark, data_dir, "checkin"), first_day)
