"""Generate synthetic resource, incident and assignment documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    sort_array,
    struct,
    when,
)

from taxiway import labels
from taxiway.functions.columns import map_value
from taxiway.functions.numbers import integer_divide
from taxiway.functions.times import DAY, HOUR, SECOND, iso_text, add_micros
from taxiway.schemas import INCIDENTS, RESOURCES
from taxiway.synthetic.draws import Draws, SamplingPool, Season

BRIDGE_PERCENT = 70
BRIDGES_PER_PIER = 30

# Percentage of jet bridges in each state, and the available radar bands.
BRIDGE_STATE_WEIGHTS = {"Libre": 55, "Ocupado": 35, "Mantenimiento": 10}
RADAR_BANDS = ("Banda L", "Banda S", "Banda C", "Banda X")

# Maps each incident type to (percentage of incidents, probability of delaying flights,
# description prefix).
INCIDENT_TYPE_PROFILES = {
    labels.RADAR_FAILURE: (15, 0.60, "Eco del radar intermitente"),
    labels.FLOOD: (5, 0.30, "Agua empozada"),
    labels.FUEL_SHORTAGE: (20, 0.80, "Cisterna vacía"),
    labels.ROAD_CONGESTION: (25, 0.55, "Cola de vehículos"),
    labels.BRIDGE_FAILURE: (30, 0.70, "Pasarela trabada"),
    labels.OTHER_INCIDENT: (5, 0.20, "Aviso sin clasificar"),
}
DESCRIPTION_SUFFIXES = ("", ", según el turno anterior", "; la cuadrilla va en camino")

# Percentage of incidents at each severity, from least to most severe.
SEVERITY_DISTRIBUTION = {"Leve": 40, "Moderada": 35, "Alta": 20, "Critica": 5}

OPEN_INCIDENT_PROBABILITY = 0.30
SECOND_ASSIGNMENT_PROBABILITY = 0.60

# Fuel shortages only affect the top N airlines by flight count.
FUEL_INCIDENT_AIRLINE_COUNT = 2

# Inclusive ranges.
BRIDGE_LENGTH_CM_RANGE = (1200, 4200)
RADAR_RANGE_BOUNDS = (80, 400)
REPAIR_HOURS_RANGE = (1, 72)
RESOURCES_PER_INCIDENT = (1, 3)
FLIGHTS_PER_INCIDENT = (1, 5)


def generate_resources(ids_df: DataFrame, config: Season) -> DataFrame:
    """Generate a resource document per id: jet bridges for the lowest ids, radars for the rest."""
    pool = SamplingPool(ids_df.toDF("id"), "id")
    draws = config.draws("recursos", "id")
    slot = col("slot")
    bridge_count = pool.size * BRIDGE_PERCENT // 100
    is_bridge = slot < bridge_count
    pier = integer_divide(slot, BRIDGES_PER_PIER) + 1
    gate = slot % BRIDGES_PER_PIER + 1
    name = when(
        is_bridge, format_string("Muelle %d, puerta %02d", pier, gate)
    ).otherwise(format_string("Antena %03d", slot - bridge_count + 1))
    bridge = struct(
        draws.weighted("state", BRIDGE_STATE_WEIGHTS).alias("estado_acople"),
        (draws.integer("length", *BRIDGE_LENGTH_CM_RANGE) / 100).alias("longitud"),
        draws.choice("class", labels.AIRCRAFT_CLASSES).alias("clase_max"),
    )
    radar = struct(
        draws.integer("range", *RADAR_RANGE_BOUNDS).alias("rango_alcance"),
        draws.choice("band", RADAR_BANDS).alias("frecuencia"),
    )
    return pool.rows.select(
        "id",
        name.alias("nombre_tecnico_locacion"),
        when(is_bridge, labels.JET_BRIDGE).otherwise(labels.RADAR).alias("tipo"),
        when(is_bridge, bridge).cast(RESOURCES.schema["manga"].dataType).alias("manga"),
        when(~is_bridge, radar).cast(RESOURCES.schema["radar"].dataType).alias("radar"),
    )


def with_description(incidents_df: DataFrame, config: Season) -> DataFrame:
    """Set ``descripcion`` to synthetic text based on ``tipo_incidencia``."""
    draws = config.draws("descripcion", "id")
    prefixes = {
        incident_type: prefix
        for incident_type, (_, _, prefix) in INCIDENT_TYPE_PROFILES.items()
    }
    description = format_string(
        "%s en la zona %d%s",
        map_value("tipo_incidencia", prefixes, default=prefixes[labels.OTHER_INCIDENT]),
        draws.integer("zone", 1, 99),
        draws.choice("remark", DESCRIPTION_SUFFIXES),
    )
    return incidents_df.withColumn("descripcion", description)


def incidents(
    ids_df: DataFrame, resources_df: DataFrame, flights_df: DataFrame, config: Season
) -> DataFrame:
    """Generate an incident per id, with resources matching its type and any delayed flights."""
    draws = config.draws("incidencias", "id")
    type_weights = {
        incident_type: weight
        for incident_type, (weight, _, _) in INCIDENT_TYPE_PROFILES.items()
    }
    incidents_df = ids_df.toDF("id").withColumn(
        "tipo_incidencia", draws.weighted("type", type_weights)
    )
    reported_at = config.instant(
        draws.integer("second", 0, config.days * DAY // SECOND - 1) * SECOND
    )
    closed_at = add_micros(
        reported_at, draws.integer("repair", *REPAIR_HOURS_RANGE) * HOUR
    )
    documents_df = with_description(incidents_df, config).withColumns(
        {
            "gravedad": draws.weighted("severity", SEVERITY_DISTRIBUTION),
            "fecha_reporte": iso_text(reported_at),
            "fecha_cierre": when(
                ~draws.chance("open", OPEN_INCIDENT_PROBABILITY), iso_text(closed_at)
            ),
        }
    )
    links_by_column = {
        "afecta_recursos": _sample_affected_resources(
            incidents_df, resources_df, draws
        ).select("id", "recurso_id"),
        "retrasa_vuelos": _sample_delayed_flights(
            incidents_df, flights_df, draws
        ).select("id", "vuelo_id"),
    }
    for name, links_df in links_by_column.items():
        link_array = sort_array(collect_list(struct(links_df.columns[1])))
        documents_df = documents_df.join(
            links_df.groupBy("id").agg(link_array.alias(name)), "id", "left"
        )
        documents_df = documents_df.withColumn(name, coalesce(name, array()))
    return documents_df.select(*INCIDENTS.columns)


def generate_assignments(
    flight_ids_df: DataFrame, resources_df: DataFrame, config: Season
) -> DataFrame:
    """Assign a jet bridge to every flight, and a second resource of either type to some."""
    pool = _build_resource_pool(resources_df)
    draws = config.draws("asignaciones", "vuelo_id")
    bridge_slot = draws.integer("bridge", 0, pool.leading - 1)
    other_slot = draws.integer("other", 0, pool.size - 2)
    second_slot = when(
        draws.chance("second", SECOND_ASSIGNMENT_PROBABILITY),
        other_slot + (other_slot >= bridge_slot).cast("int"),
    )
    return pool.pick(
        flight_ids_df.toDF("vuelo_id"), explode(array(bridge_slot, second_slot))
    ).drop("tipo")


def _build_resource_pool(resources_df: DataFrame) -> SamplingPool:
    valid_df = resources_df.filter(col("tipo").isin(*labels.RESOURCE_TYPES))
    resource_types_df = valid_df.select(
        col("id").alias("recurso_id"), "tipo"
    ).distinct()
    return SamplingPool(
        resource_types_df, "recurso_id", leading=col("tipo") == labels.JET_BRIDGE
    )


def _sample_affected_resources(
    incidents_df: DataFrame, resources_df: DataFrame, draws: Draws
) -> DataFrame:
    pool = _build_resource_pool(resources_df)
    slots = draws.distinct_slots(
        "resources",
        draws.integer("resource count", *RESOURCES_PER_INCIDENT),
        start=_when_incident_type(labels.RADAR_FAILURE, pool.leading, otherwise=0),
        stop=_when_incident_type(
            labels.BRIDGE_FAILURE, pool.leading, otherwise=pool.size
        ),
    )
    return pool.pick(incidents_df, explode(slots))


def _sample_delayed_flights(
    incidents_df: DataFrame, flights_df: DataFrame, draws: Draws
) -> DataFrame:
    flight_counts_df = (
        flights_df.groupBy("ruc_aerolinea")
        .count()
        .orderBy(desc("count"), "ruc_aerolinea")
    )
    top_airlines = [
        row.ruc_aerolinea for row in flight_counts_df.take(FUEL_INCIDENT_AIRLINE_COUNT)
    ]
    pool = SamplingPool(
        flights_df.select(col("id").alias("vuelo_id"), "ruc_aerolinea"),
        "vuelo_id",
        leading=col("ruc_aerolinea").isin(top_airlines),
    )
    delay_probs = {
        incident_type: prob
        for incident_type, (_, prob, _) in INCIDENT_TYPE_PROFILES.items()
    }
    slots = draws.distinct_slots(
        "flights",
        draws.integer("flight count", *FLIGHTS_PER_INCIDENT),
        start=0,
        stop=_when_incident_type(
            labels.FUEL_SHORTAGE, pool.leading, otherwise=pool.size
        ),
    )
    delay_incidents_df = incidents_df.filter(
        draws.chance("delays", map_value("tipo_incidencia", delay_probs))
    )
    return pool.pick(delay_incidents_df, explode(slots))


def _when_incident_type(incident_type: str, value: int, otherwise: int) -> Column:
    return map_value("tipo_incidencia", {incident_type: value}, default=otherwise)
