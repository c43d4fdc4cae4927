"""Business reports and their drill-downs."""

from taxiway.reports.delays import (
    delay_distribution,
    delay_distribution_lake,
    flight_delay_facts,
    peak_hour_delays,
    peak_hour_delays_lake,
    report_dialect_parity,
)
from taxiway.reports.drilldowns import (
    billable_tickets,
    fee_exclusions,
    fuel_affected_flights,
    recent_resource_incidents,
)
from taxiway.reports.fees import fee_billing_rollup, fee_revenue_by_category
from taxiway.reports.fuel import fuel_incident_rate
from taxiway.reports.resources import (
    resource_failure_ranking,
    resource_failure_ranking_lake,
)

__all__ = [
    "billable_tickets",
    "delay_distribution",
    "delay_distribution_lake",
    "fee_billing_rollup",
    "fee_exclusions",
    "fee_revenue_by_category",
    "flight_delay_facts",
    "fuel_affected_flights",
    "fuel_incident_rate",
    "peak_hour_delays",
    "peak_hour_delays_lake",
    "recent_resource_incidents",
    "report_dialect_parity",
    "resource_failure_ranking",
    "resource_failure_ranking_lake",
]
