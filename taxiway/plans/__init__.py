"""Multi-step jobs that write to the lake, the warehouse, the catalog or a database."""

from taxiway.plans.daily_refresh import daily_lake_refresh
from taxiway.plans.ingest import (
    ingest_flight_system,
    ingest_infrastructure_system,
    ingest_passenger_system,
)
from taxiway.plans.lake_catalog import register_lake_catalog
from taxiway.plans.reconciliation import ingest_reconciliation
from taxiway.plans.report_suite import run_report_suite
from taxiway.plans.restatements import report_baseline_diff
from taxiway.plans.seed_export import export_seed_files
from taxiway.plans.snapshots import snapshot_read_as_of
from taxiway.plans.views import publish_fee_revenue_view, publish_peak_hour_view
from taxiway.plans.warehouse import (
    flatten_document_files,
    load_multiline_csv,
    load_warehouse,
)

__all__ = [
    "daily_lake_refresh",
    "export_seed_files",
    "flatten_document_files",
    "ingest_flight_system",
    "ingest_infrastructure_system",
    "ingest_passenger_system",
    "ingest_reconciliation",
    "load_multiline_csv",
    "load_warehouse",
    "publish_fee_revenue_view",
    "publish_peak_hour_view",
    "register_lake_catalog",
    "report_baseline_diff",
    "run_report_suite",
    "snapshot_read_as_of",
]
