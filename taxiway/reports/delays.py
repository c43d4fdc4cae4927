"""Flight delay reports: the delay distribution, and peak versus off-peak delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from taxiway import labels
from taxiway.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    Mode,
    delay,
    is_active,
    is_delayed,
    peak_band,
    time_band,
)
from taxiway.functions.numbers import (
    to_wide_decimal,
    percentage,
    round_half_up,
    rounded_ratio,
    integer_divide,
)
from taxiway.functions.times import MINUTE, SECOND, hour_of_day, iso_text, period_start
from taxiway.operators.joins import skew_join
from taxiway.operators.percentiles import (
    interpolated_percentile,
    population_stddev,
    build_ranked_histogram,
)
from taxiway.sources.dataset import read_table, read_tables
from taxiway.transforms.conform import get_latest_snapshot, typed_flights

FLOWN_STATES = (labels.DELAYED, labels.DEPARTED, labels.LANDED)
MIN_FLIGHTS_PER_AIRLINE = 30
LOCAL_ZONE = "-05:00"

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# The grouping levels of the delay distribution, and the category of its overall row.
OVERALL = "GLOBAL"
BY_BAND = "POR FRANJA"
BY_AIRLINE = "POR AEROLINEA"
WHOLE_PERIOD = "Todo el periodo"


def filter_flown_flights(
    flights: DataFrame, flight_type: str = labels.INTERNATIONAL
) -> DataFrame:
    """Return the delayed, departed or landed flights of the given type whose delay is known."""
    matches_type_and_state = (col("tipo") == flight_type) & col("estado").isin(
        *FLOWN_STATES
    )
    return typed_flights(flights.filter(matches_type_and_state)).filter(
        isnotnull("hora_programada") & isnotnull("hora_real")
    )


def delay_distribution_report(
    flights: DataFrame,
    airlines: DataFrame | None = None,
    *,
    flight_type: str = labels.INTERNATIONAL,
    min_flights: int = MIN_FLIGHTS_PER_AIRLINE,
    limit: int = 100,
    zone: str = "UTC",
    mode: Mode = Mode.EXACT,
) -> DataFrame:
    """Compute the mean, stddev and percentiles of delay: overall, by time band and by airline.

    Airline rows require ``airlines``, are grouped by name and need at least ``min_flights`` flights.
    The overall row is returned even if there are no flights.
    """
    mode = Mode(mode)
    flown_flights = filter_flown_flights(flights, flight_type)
    overall_level = _grouping_level(OVERALL, lit(WHOLE_PERIOD))
    levels = [
        overall_level,
        _grouping_level(BY_BAND, time_band("hora_programada", zone)),
    ]
    if airlines is not None:
        airline_names = airlines.select(col("ruc").alias("ruc_aerolinea"), "nombre")
        flown_flights = skew_join(flown_flights, airline_names, "ruc_aerolinea", "left")
        levels.append(_grouping_level(BY_AIRLINE, col("nombre")))
    # A row with a null delay ensures the overall group exists without affecting any metric.
    placeholder = flights.sparkSession.range(1, numPartitions=1).select(
        inline(array(overall_level))
    )
    delays = (
        flown_flights.select(delay(mode).alias("delay"), inline(array(*levels)))
        .filter(isnotnull("categoria"))
        .unionByName(placeholder, allowMissingColumns=True)
    )
    flown_count = _count_flights_where(isnotnull("delay"))
    stats = _aggregate_delay_stats(
        delays, ["grupo", "categoria"], [50, 90, 99], mode, vuelos=flown_count
    ).filter((col("grupo") != BY_AIRLINE) | (col("vuelos") >= min_flights))
    delay_ordering = [] if mode is Mode.LAKE else [desc("retraso_promedio_min")]
    return stats.orderBy("grupo", *delay_ordering, "categoria").limit(limit)


def peak_hour_report(
    flights: DataFrame,
    *,
    threshold_minutes: int = DELAY_THRESHOLD_MINUTES,
    zone: str = "UTC",
    mode: Mode = Mode.EXACT,
) -> DataFrame:
    """Compute the share of delayed flights, and mean and p90 delay, by peak band and flight type.

    Flights that have not yet departed count in the share but not in the mean or the percentile.
    """
    mode = Mode(mode)
    delays = (
        typed_flights(flights.filter(is_active()))
        .filter(isnotnull("hora_programada"))
        .select(
            peak_band("hora_programada", zone).alias("franja"),
            "tipo",
            delay(mode).alias("delay"),
            is_delayed(mode, threshold_minutes).alias("delayed"),
        )
    )
    total_count = F.sum("size")
    delayed_count = _count_flights_where(col("delayed"))
    stats = _aggregate_delay_stats(
        delays,
        ["franja", "tipo"],
        [90],
        mode,
        vuelos=total_count,
        vuelos_retrasados=delayed_count,
        pct_retrasados=percentage(delayed_count, total_count),
    )
    report = stats.drop("desv_estandar_min").withColumnRenamed("p90", "retraso_p90_min")
    return report.orderBy("franja", "tipo")


def build_delay_facts(flights: DataFrame, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each flight's time bands, delay and delayed flag, which the reports aggregate."""
    return flights.select(
        "id",
        iso_text(period_start("hora_programada", SECOND)).alias("programada_iso"),
        hour_of_day("hora_programada").alias("hora"),
        hour_of_day("hora_programada", local_zone).alias("hora_local"),
        time_band("hora_programada").alias("franja_horaria"),
        peak_band("hora_programada").alias("franja"),
        (delay() / MINUTE).alias("retraso_min"),
        integer_divide(delay(), MINUTE).alias("retraso_min_entero"),
        is_delayed().cast("int").alias("es_retrasado"),
    )


def compare_modes(flights: DataFrame) -> DataFrame:
    """Compare the delay metrics of exact and lake mode per airline and flight type."""
    exact_minutes = delay(Mode.EXACT) / MINUTE
    lake_minutes = delay(Mode.LAKE) / MINUTE
    is_delayed_exact = is_delayed(Mode.EXACT)
    is_delayed_lake = is_delayed(Mode.LAKE)
    return (
        flights.filter(is_active())
        .groupBy("ruc_aerolinea", "tipo")
        .agg(
            count("*").alias("vuelos"),
            count_if(is_delayed_exact).alias("retrasados_exacto"),
            count_if(is_delayed_lake).alias("retrasados_lago"),
            count_if(is_delayed_exact != is_delayed_lake).alias("discrepantes"),
            avg(exact_minutes).alias("media_exacta"),
            avg(lake_minutes).alias("media_lago"),
            stddev_pop(exact_minutes).alias("desv_exacta"),
            stddev_samp(lake_minutes).alias("desv_lago"),
        )
    )


def _grouping_level(group: str, category: Column) -> Column:
    return struct(lit(group).alias("grupo"), category.alias("categoria"))


def _count_flights_where(condition: Column) -> Column:
    return F.sum(when(condition, col("size")).otherwise(0))


def _aggregate_delay_stats(
    delays: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    mode: Mode,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` and the mean, stddev and percentiles of delay in minutes per group.

    Each row being aggregated represents ``size`` flights.
    """
    if mode is Mode.LAKE:
        weighted_delays = delays.withColumn("size", lit(1))
        stddev = stddev_samp("delay")
        approx_percentiles = percentile_approx(
            "delay", [p / 100 for p in percents], PERCENTILE_ACCURACY
        )
        percentiles = {
            percent: approx_percentiles[i] for i, percent in enumerate(percents)
        }
    else:
        weighted_delays = build_ranked_histogram(delays, keys, "delay", MINUTE)
        stddev = population_stddev("delay")
        percentiles = {
            percent: interpolated_percentile("delay", percent) for percent in percents
        }
    non_null_count = to_wide_decimal(_count_flights_where(isnotnull("delay")))
    mean = rounded_ratio(
        F.sum(to_wide_decimal("delay") * col("size")), non_null_count * MINUTE
    )
    return weighted_delays.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        mean.alias("retraso_promedio_min"),
        round_half_up(stddev / MINUTE).alias("desv_estandar_min"),
        *(
            rounded_ratio(value, lit(MINUTE)).alias(f"p{p}")
            for p, value in percentiles.items()
        ),
    )


def delay_distribution(
    spark: SparkSession, data_dir: str, *, flight_type: str = labels.INTERNATIONAL
) -> DataFrame:
    """Report the mean, stddev and exact percentiles of delay: overall, by time band and airline."""
    flights, airlines = read_tables(spark, data_dir, "vuelo", "aerolinea")
    return delay_distribution_report(flights, airlines, flight_type=flight_type)


def delay_distribution_lake(
    spark: SparkSession, data_dir: str, *, flight_type: str = labels.INTERNATIONAL
) -> DataFrame:
    """Report the latest snapshot's delay distribution in whole minutes, overall and by time band."""
    flights = get_latest_snapshot(read_table(spark, data_dir, "vuelo_lake"))
    return delay_distribution_report(flights, flight_type=flight_type, mode=Mode.LAKE)


def peak_hour_delays(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Report delayed flights in the morning peak, the evening peak and off-peak, by flight type."""
    return peak_hour_report(read_table(spark, data_dir, "vuelo"), zone=zone)


def peak_hour_delays_lake(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Report the latest snapshot's peak-hour delays in whole minutes, with an approximate p90."""
    flights = get_latest_snapshot(read_table(spark, data_dir, "vuelo_lake"))
    return peak_hour_report(flights, zone=zone, mode=Mode.LAKE)


def flight_delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-flight facts for drilling down into the delay reports."""
    return build_delay_facts(read_table(spark, data_dir, "vuelo"))


def report_dialect_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact and lake definitions of delay on the same flights."""
    return compare_modes(read_table(spark, data_dir, "vuelo"))
