"""Categorical values written by the source systems, kept in Spanish to match the data."""

# Flight states and types.
SCHEDULED = "Programado"
BOARDING = "Embarcando"
DEPARTED = "Despegado"
LANDED = "Aterrizado"
DELAYED = "Retrasado"
CANCELLED = "Cancelado"
FLIGHT_STATES = (SCHEDULED, BOARDING, DEPARTED, LANDED, DELAYED, CANCELLED)

DOMESTIC = "Nacional"
INTERNATIONAL = "Internacional"
FLIGHT_TYPES = (DOMESTIC, INTERNATIONAL)

# Ticket boarding states.
ISSUED = "Emitido"
CHECKED_IN = "Check-in"
BOARDED = "Embarcado"
NO_SHOW = "No-show"
TICKET_STATES = (ISSUED, CHECKED_IN, BOARDED, NO_SHOW, CANCELLED)

# Identity document types.
NATIONAL_ID = "DNI"
PASSPORT = "Pasaporte"
RESIDENCE_CARD = "Carnet de Extranjeria"
DOCUMENT_TYPES = (NATIONAL_ID, PASSPORT, RESIDENCE_CARD)

# Aircraft size classes, smallest first.
AIRCRAFT_CLASSES = ("A", "B", "C", "D", "E", "F")

# Resource types.
JET_BRIDGE = "manga"
RADAR = "radar"
RESOURCE_TYPES = (JET_BRIDGE, RADAR)

# Incident severities with their weights, and incident types.
CRITICAL = "Critica"
SEVERITY_WEIGHTS = {"Leve": 1, "Moderada": 2, "Alta": 3, CRITICAL: 4}

RADAR_FAILURE = "Falla_Radar"
FLOOD = "Inundacion"
FUEL_SHORTAGE = "Falta_Combustible"
ROAD_CONGESTION = "Saturacion_Vial"
BRIDGE_FAILURE = "Manga_Inoperativa"
OTHER_INCIDENT = "Otro"
INCIDENT_TYPES = (
    RADAR_FAILURE,
    FLOOD,
    FUEL_SHORTAGE,
    ROAD_CONGESTION,
    BRIDGE_FAILURE,
    OTHER_INCIDENT,
)
