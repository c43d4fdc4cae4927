"""Generate synthetic tickets, check-ins and bags consistent with each flight's state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from taxiway import labels
from taxiway.functions.columns import map_value
from taxiway.functions.flights import is_travelling
from taxiway.functions.numbers import zero_pad
from taxiway.functions.times import MINUTE, add_micros, utc_date
from taxiway.operators.joins import skew_join
from taxiway.schemas import MEASURE, MONEY
from taxiway.synthetic.draws import SamplingPool, Season
from taxiway.transforms.flights import select_flight_columns

# Percentage of tickets in each boarding state, keyed by flight state.
BOARDING_STATE_WEIGHTS = {
    labels.SCHEDULED: {labels.ISSUED: 70, labels.CHECKED_IN: 30},
    labels.BOARDING: {labels.ISSUED: 20, labels.CHECKED_IN: 80},
    labels.DEPARTED: {labels.BOARDED: 90, labels.NO_SHOW: 10},
    labels.LANDED: {labels.BOARDED: 90, labels.NO_SHOW: 10},
    labels.DELAYED: {labels.ISSUED: 10, labels.CHECKED_IN: 60, labels.BOARDED: 30},
    labels.CANCELLED: {labels.CANCELLED: 100},
}

# PRICES is the (min, mode, max) of a triangular distribution; the rest are inclusive ranges.
PRICES = (50, 250, 800)
DAYS_BOOKED_AHEAD = (1, 90)
CHECKIN_MINUTES_AHEAD = (60, 240)
COUNTER_RANGE = (1, 60)
BAG_WEIGHT_KG_RANGE = (5, 32)

DECLARED_BAGS_PROBABILITY = 0.80
HAS_BAGS_PROBABILITY = 0.75
BAG_COUNT_WEIGHTS = {1: 65, 2: 35}
BAG_KILOS_MEAN, BAG_KILOS_DEVIATION = 18, 6


def generate_tickets(
    ids_df: DataFrame, person_ids_df: DataFrame, flights_df: DataFrame, config: Season
) -> DataFrame:
    """Generate a ticket for each id, assigned to a random person and flight."""
    draws = config.draws("ticket", "id_ticket")
    flight_pool = SamplingPool(
        select_flight_columns(flights_df, "estado", "hora_programada"), "id_vuelo"
    )
    person_pool = SamplingPool(person_ids_df.toDF("id_persona"), "id_persona")
    boarding_states = {
        state: draws.weighted("state", weights)
        for state, weights in BOARDING_STATE_WEIGHTS.items()
    }
    days_ahead = draws.integer("days ahead", *DAYS_BOOKED_AHEAD).cast("int")
    bookings_df = flight_pool.pick_any(ids_df.toDF("id_ticket"), draws, "flight")
    return person_pool.pick_any(bookings_df, draws, "person").select(
        "id_ticket",
        draws.triangular("price", *PRICES).cast(MONEY).alias("precio"),
        date_sub(utc_date("hora_programada"), days_ahead).alias("fecha_emision"),
        map_value("estado", boarding_states, default=labels.ISSUED).alias(
            "estado_boarding"
        ),
        "id_vuelo",
        "id_persona",
    )


def generate_checkins(
    tickets_df: DataFrame, flights_df: DataFrame, config: Season
) -> DataFrame:
    """Generate a check-in 1-4 hours before the flight for each checked-in or boarded ticket."""
    draws = config.draws("checkin", "id_ticket")
    lead_time_micros = draws.integer("minutes ahead", *CHECKIN_MINUTES_AHEAD) * MINUTE
    counter = zero_pad(draws.integer("counter", *COUNTER_RANGE), 2)
    schedule_df = select_flight_columns(flights_df, "hora_programada")
    return skew_join(
        tickets_df.filter(is_travelling()), schedule_df, "id_vuelo"
    ).select(
        "id_ticket",
        add_micros("hora_programada", -lead_time_micros).alias("fecha_hora"),
        concat(lit("C"), counter).alias("counter"),
        draws.chance("declares", DECLARED_BAGS_PROBABILITY).alias("con_equipaje"),
    )


def generate_bags(tickets_df: DataFrame, config: Season) -> DataFrame:
    """Generate one or two bags for most tickets, excluding cancellations and no-shows.

    Bag tags are derived from the ticket id.
    """
    ticket_draws = config.draws("equipaje", "id_ticket")
    bag_draws = config.draws("equipaje", "id_ticket", "bag")
    bag_count = ticket_draws.weighted("count", BAG_COUNT_WEIGHTS)
    bag_tag = concat(lit("BHS"), zero_pad("id_ticket", 9), "bag")
    weight_kg = bag_draws.normal("weight", BAG_KILOS_MEAN, BAG_KILOS_DEVIATION)
    min_weight, max_weight = map(lit, BAG_WEIGHT_KG_RANGE)
    return (
        tickets_df.filter(
            ~col("estado_boarding").isin(labels.CANCELLED, labels.NO_SHOW)
        )
        .filter(ticket_draws.chance("brings", HAS_BAGS_PROBABILITY))
        .withColumn("bag", explode(sequence(lit(0), bag_count - 1)))
        .select(
            bag_tag.alias("id"),
            least(greatest(weight_kg, min_weight), max_weight)
            .cast(MEASURE)
            .alias("peso"),
            "id_persona",
            "id_vuelo",
        )
    )
