"""Data quality checks and audits that count or list violations."""

from taxiway.quality.audits import (
    baggage_reconciliation,
    boarding_consistency_audit,
    crew_roster_audit,
    jet_bridge_assignment_audit,
)
from taxiway.quality.deliveries import (
    constraint_violations,
    infer_file_schemas,
    quarantine_bad_lines,
)
from taxiway.quality.integrity import (
    label_domain_audit,
    orphan_references,
    table_constraint_violations,
    table_row_counts,
)
from taxiway.quality.snapshots import (
    approx_snapshot_profile,
    lake_source_reconciliation,
)

__all__ = [
    "approx_snapshot_profile",
    "baggage_reconciliation",
    "boarding_consistency_audit",
    "constraint_violations",
    "crew_roster_audit",
    "infer_file_schemas",
    "jet_bridge_assignment_audit",
    "label_domain_audit",
    "lake_source_reconciliation",
    "orphan_references",
    "quarantine_bad_lines",
    "table_constraint_violations",
    "table_row_counts",
]
