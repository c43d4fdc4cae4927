"""Approximate passenger metrics that use fixed-size sketches to avoid shuffling every ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    weekday,
)

from taxiway.functions.numbers import distinct_sketch
from taxiway.functions.times import MINUTE, elapsed_micros, hour_of_day, utc_date
from taxiway.operators.subtotals import with_subtotals
from taxiway.sources.dataset import read_table, read_tables
from taxiway.sources.folders import save_result
from taxiway.sources.scratch import new_folder
from taxiway.transforms.flights import get_traveled_tickets, join_active_flights

# Recommended check-in window, in minutes before departure.
CHECKIN_WINDOW = (60, 240)

LEAD_TIME_PERCENTILES = (10, 50, 90, 99)
PERCENTILE_ACCURACY = 2_000


def build_traveller_sketches(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the ticket count and a mergeable HLL sketch of travellers per airline and week."""
    flight_date = utc_date("hora_programada")
    week_start = (
        date_sub(flight_date, weekday(flight_date)).cast("string").alias("semana")
    )
    return (
        get_traveled_tickets(tickets, flights, "ruc_aerolinea", week_start)
        .groupBy("ruc_aerolinea", "semana")
        .agg(
            count("*").alias("tickets"), distinct_sketch("id_persona").alias("personas")
        )
    )


def estimate_distinct_travellers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct travellers per airline-week, per airline and overall."""
    return with_subtotals(
        sketches,
        ["ruc_aerolinea", "semana"],
        tickets=F.sum("tickets"),
        viajeros=hll_sketch_estimate(hll_union_agg("personas")),
    )


def compute_checkin_lead_times(
    checkins: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute check-in lead time percentiles, in minutes, by flight type and scheduled hour."""
    flight_checkins = join_active_flights(
        checkins.join(tickets, "id_ticket"), flights, "tipo", "hora_programada"
    )
    lead_minutes = elapsed_micros("fecha_hora", "hora_programada") / MINUTE
    percentiles = percentile_approx(
        lead_minutes,
        [percent / 100 for percent in LEAD_TIME_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return flight_checkins.groupBy(
        "tipo", hour_of_day("hora_programada").alias("hora")
    ).agg(
        count("*").alias("checkins"),
        count_if(lead_minutes.between(*CHECKIN_WINDOW)).alias("en_ventana"),
        *(
            percentiles[i].alias(f"p{percent}")
            for i, percent in enumerate(LEAD_TIME_PERCENTILES)
        ),
    )


def find_frequent_ticket_holders(
    tickets: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the accounts that hold more than ``1 / inverse_support`` of all tickets.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, with no false
    negatives. Only their tickets are counted, so the long tail of small accounts is never shuffled.
    """
    frequent_items = tickets.freqItems(["id_persona"], support=0.5 / inverse_support)
    candidates = frequent_items.select(
        explode("id_persona_freqItems").alias("id_persona")
    )
    return (
        tickets.join(broadcast(candidates), "id_persona", "semi")
        .groupBy("id_persona")
        .agg(count("*").alias("tickets_estimados"))
        .withColumn("total_tickets", tickets.agg(count("*")).scalar())
        .filter(col("tickets_estimados") * inverse_support > col("total_tickets"))
    )


def approx_distinct_travellers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save weekly traveller sketches per airline and return estimates at three rollup levels."""
    sketches = build_traveller_sketches(
        *read_tables(spark, data_dir, "ticket", "vuelo")
    )
    sketch_dir = f"{work_dir or new_folder(spark, 'sketches')}/viajeros_por_semana"
    return estimate_distinct_travellers(save_result(sketches, sketch_dir))


def approx_checkin_lead_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate check-in lead time percentiles, used to plan counter staffing."""
    return compute_checkin_lead_times(
        *read_tables(spark, data_dir, "checkin", "ticket", "vuelo")
    )


def approx_heavy_ticket_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a disproportionate share of tickets, which inflate passenger counts."""
    return find_frequent_ticket_holders(read_table(spark, data_dir, "ticket"))
