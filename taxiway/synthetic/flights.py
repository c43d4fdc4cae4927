"""Generate synthetic airlines, aircraft, flights and crew rosters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, format_string, lit, substring, when

from taxiway import labels
from taxiway.functions.columns import map_value
from taxiway.functions.flights import PEAK_BANDS
from taxiway.functions.numbers import integer_divide
from taxiway.functions.times import DAY, HOUR, MINUTE, add_micros
from taxiway.operators.frames import create_small_df
from taxiway.schemas import TABLES
from taxiway.synthetic.draws import SamplingPool, Season
from taxiway.transforms.flights import format_flight_code, with_airline_sequence

AIRLINE_COUNT = 24
FIRST_TAX_ID = 20_100_000_001
ALLIANCES = ("Star Alliance", "SkyTeam", "Oneworld", "Ninguna")

# Indexes (in tax id order) of the busiest airlines, and their sampling weight relative to the rest.
BUSY_AIRLINES = (0, 5)
BUSY_AIRLINE_WEIGHT = 3

# Models are spread evenly over this capacity range and over all size classes except the largest.
MODEL_COUNT = 13
FEWEST_SEATS, MOST_SEATS = 78, 396

HUB = "HUB"
DOMESTIC_AIRPORTS, INTERNATIONAL_AIRPORTS = 10, 16

# Fraction of flights forced into a peak hour. The rest are uniform over all hours, including peaks.
PEAK_BIAS = 0.55

# Percentage of flights in each state, and the delay range for states with an actual flight time.
STATE_WEIGHTS = {
    labels.SCHEDULED: 30,
    labels.BOARDING: 5,
    labels.DEPARTED: 10,
    labels.LANDED: 35,
    labels.DELAYED: 15,
    labels.CANCELLED: 5,
}
DELAY_MINUTES_BY_STATE = {
    labels.DEPARTED: (0, 30),
    labels.LANDED: (0, 30),
    labels.DELAYED: (16, 120),
}

CREW_SIZE_RANGE = (3, 6)


def generate_airlines(spark: SparkSession) -> DataFrame:
    """Generate a fixed set of fictional airlines."""
    rows = (
        (
            str(FIRST_TAX_ID + n),
            f"Z{chr(ord('A') + n)} Lineas Aereas",
            ALLIANCES[n % len(ALLIANCES)],
        )
        for n in range(AIRLINE_COUNT)
    )
    return create_small_df(spark, rows, TABLES["aerolinea"].schema)


def generate_aircraft(registrations_df: DataFrame, config: Season) -> DataFrame:
    """Generate an aircraft of a random model for each registration in a single-column DataFrame."""
    model_index = config.draws("aeronave", "placa").integer("model", 0, MODEL_COUNT - 1)
    seats = FEWEST_SEATS + integer_divide(
        model_index * (MOST_SEATS - FEWEST_SEATS), MODEL_COUNT - 1
    )
    size_classes = list(labels.AIRCRAFT_CLASSES[:-1])
    return registrations_df.toDF("placa").withColumns(
        {
            "modelo": format_string("Modelo %d", seats),
            "fabricante": format_string("Fabricante %d", model_index % 4 + 1),
            "capacidad": seats.cast("int"),
            "clase": lit(size_classes)[
                integer_divide(model_index * len(size_classes), MODEL_COUNT)
            ],
        }
    )


def generate_flights(
    ids_df: DataFrame, airlines_df: DataFrame, aircraft_df: DataFrame, config: Season
) -> DataFrame:
    """Generate a flight to or from the hub for each id, with a random airline and aircraft."""
    draws = config.draws("vuelo", "id")
    prefix = substring("nombre", 1, 2).alias("prefix")
    airline_pool = SamplingPool(
        airlines_df.select(col("ruc").alias("ruc_aerolinea"), prefix), "ruc_aerolinea"
    )
    aircraft_pool = SamplingPool(
        aircraft_df.select(col("placa").alias("placa_aeronave")), "placa_aeronave"
    )
    busy_slots = [slot for slot in BUSY_AIRLINES if slot < airline_pool.size] or [0]
    sample = draws.integer(
        "airline",
        0,
        airline_pool.size + len(busy_slots) * (BUSY_AIRLINE_WEIGHT - 1) - 1,
    )
    airline_slot = when(sample < airline_pool.size, sample).otherwise(
        draws.choice("busy airline", busy_slots)
    )
    assigned_df = aircraft_pool.pick_any(
        airline_pool.pick(ids_df.toDF("id"), airline_slot), draws, "aircraft"
    )

    peak_hours = [
        hour for first, last in PEAK_BANDS.values() for hour in range(first, last + 1)
    ]
    peak_hour = draws.choice("peak hour", peak_hours)
    any_hour = draws.integer("hour", 0, 23)
    hour = when(draws.chance("peak", PEAK_BIAS), peak_hour).otherwise(any_hour)
    day = draws.integer("day", 0, config.days - 1)
    minute = 5 * draws.integer("minute", 0, 11)
    delay_minutes = {
        state: draws.integer("late", *bounds)
        for state, bounds in DELAY_MINUTES_BY_STATE.items()
    }
    airport_number = draws.integer(
        "airport", 1, DOMESTIC_AIRPORTS + INTERNATIONAL_AIRPORTS
    )
    airport_code = format_string("X%02d", airport_number)
    is_outbound = draws.chance("outbound", 0.5)
    return (
        with_airline_sequence(assigned_df)
        .withColumns(
            {
                "num_vuelo": format_flight_code(col("prefix")),
                "hora_programada": config.instant(
                    day * DAY + hour * HOUR + minute * MINUTE
                ),
                "estado": draws.weighted("state", STATE_WEIGHTS),
                "tipo": when(
                    airport_number <= DOMESTIC_AIRPORTS, labels.DOMESTIC
                ).otherwise(labels.INTERNATIONAL),
                "origen": when(is_outbound, HUB).otherwise(airport_code),
                "destino": when(is_outbound, airport_code).otherwise(HUB),
            }
        )
        .withColumn(
            "hora_real",
            add_micros("hora_programada", map_value("estado", delay_minutes) * MINUTE),
        )
        .select(*TABLES["vuelo"].columns)
    )


def generate_rosters(
    flight_ids_df: DataFrame, crew_ids_df: DataFrame, config: Season
) -> DataFrame:
    """Assign three to six distinct crew members to each flight."""
    crew_pool = SamplingPool(crew_ids_df.toDF("id_empleado"), "id_empleado")
    draws = config.draws("opera_tripulacion", "id_vuelo")
    slots = draws.distinct_slots(
        "crew", draws.integer("size", *CREW_SIZE_RANGE), 0, crew_pool.size
    )
    assigned_df = crew_pool.pick(flight_ids_df.toDF("id_vuelo"), explode(slots))
    return assigned_df.select("id_empleado", "id_vuelo")
