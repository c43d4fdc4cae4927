"""Jobs that update stored tables incrementally instead of rebuilding them."""

from taxiway.incremental.flights import (
    flight_state_history,
    merge_flight_snapshots,
    snapshot_change_feed,
)
from taxiway.incremental.incidents import upsert_incident_documents
from taxiway.incremental.rankings import backfill_resource_ranking
from taxiway.incremental.tickets import (
    incremental_fee_revenue,
    upsert_ticket_deliveries,
)

__all__ = [
    "backfill_resource_ranking",
    "flight_state_history",
    "incremental_fee_revenue",
    "merge_flight_snapshots",
    "snapshot_change_feed",
    "upsert_incident_documents",
    "upsert_ticket_deliveries",
]
