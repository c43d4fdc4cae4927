"""Source data transforms: flatten documents, cast string columns and parse delivered files."""

from taxiway.transforms.conform import conform_flights
from taxiway.transforms.deliveries import csv_lake_scan, csv_typed_load, document_scan
from taxiway.transforms.documents import (
    explode_incident_flights,
    explode_incident_links,
    explode_incident_resources,
    flatten_assignments,
    flatten_incidents,
    flatten_resources,
)
from taxiway.transforms.flights import (
    expand_aircraft_seats,
    nest_flight_documents,
    number_flights_per_airline,
)

__all__ = [
    "conform_flights",
    "csv_lake_scan",
    "csv_typed_load",
    "document_scan",
    "expand_aircraft_seats",
    "explode_incident_flights",
    "explode_incident_links",
    "explode_incident_resources",
    "flatten_assignments",
    "flatten_incidents",
    "flatten_resources",
    "nest_flight_documents",
    "number_flights_per_airline",
]
