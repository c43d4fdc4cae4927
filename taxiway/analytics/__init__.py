"""Airport operations analytics across the three source systems."""

from taxiway.analytics.estimates import (
    approx_checkin_lead_percentiles,
    approx_distinct_travellers,
    approx_heavy_ticket_holders,
)
from taxiway.analytics.failure_network import (
    resource_cofailure_pairs,
    resource_criticality_rank,
    resource_failure_clusters,
)
from taxiway.analytics.flights import airline_rolling_punctuality, route_load_factor
from taxiway.analytics.identities import passenger_identity_clusters
from taxiway.analytics.incidents import (
    flights_exposed_to_incidents,
    incident_delay_impact,
    open_incident_backlog,
)
from taxiway.analytics.resources import jet_bridge_conflicts, resource_availability
from taxiway.analytics.rotations import (
    aircraft_delay_chains,
    crew_duty_periods,
    incident_knock_on_reach,
    passenger_connections,
)
from taxiway.analytics.statistics import peak_hour_effect, repair_time_survival

__all__ = [
    "aircraft_delay_chains",
    "airline_rolling_punctuality",
    "approx_checkin_lead_percentiles",
    "approx_distinct_travellers",
    "approx_heavy_ticket_holders",
    "crew_duty_periods",
    "flights_exposed_to_incidents",
    "incident_delay_impact",
    "incident_knock_on_reach",
    "jet_bridge_conflicts",
    "open_incident_backlog",
    "passenger_connections",
    "passenger_identity_clusters",
    "peak_hour_effect",
    "repair_time_survival",
    "resource_availability",
    "resource_cofailure_pairs",
    "resource_criticality_rank",
    "resource_failure_clusters",
    "route_load_factor",
]
