"""Run the five business reports as one job and save their results."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from taxiway import labels
from taxiway.functions.flights import Mode
from taxiway.operators.frames import union_all
from taxiway.reports.delays import delay_distribution_report, peak_hour_report
from taxiway.reports.fees import FEE_TABLES, fee_revenue_by_category_id
from taxiway.reports.fuel import incident_rate_report
from taxiway.reports.resources import WINDOW_DAYS, rank_failing_resources
from taxiway.schemas import INCIDENTS, RESOURCES, TABLES
from taxiway.session import map_concurrently
from taxiway.sources.dataset import AS_OF, read_tables_with_inferred_schema
from taxiway.sources.folders import is_complete, save_result
from taxiway.sources.scratch import new_folder
from taxiway.transforms.conform import normalize_flight_columns
from taxiway.transforms.documents import (
    FLIGHT_LINKS,
    RESOURCE_LINKS,
    flatten_collections,
)

REPORT_TABLES = (
    *FEE_TABLES,
    "aerolinea",
    "recurso",
    "incidencia",
    RESOURCE_LINKS,
    FLIGHT_LINKS,
)

# The column summed for each report's control total, a quick check for differences between runs.
CONTROL_COLUMNS = {
    "resource_failure_ranking": "incidencias_total",
    "delay_distribution": "vuelos",
    "fuel_incident_rate": "vuelos_afectados",
    "fee_revenue_by_category": "pasajeros",
    "peak_hour_delays": "vuelos_retrasados",
}

# The unique key columns of each report.
REPORT_KEYS = {
    "resource_failure_ranking": ["recurso_id"],
    "delay_distribution": ["grupo", "categoria"],
    "fuel_incident_rate": ["ruc"],
    "fee_revenue_by_category": ["id_categoria"],
    "peak_hour_delays": ["franja", "tipo"],
}

# This key is dropped from the published report, so a copy that keeps it is saved in a subfolder.
_UNPUBLISHED_KEY = "id_categoria"
_WITH_KEYS_DIR = "con_claves"


def build_reports(
    tables: Mapping[str, DataFrame],
    *,
    days: int = WINDOW_DAYS,
    flight_type: str = labels.INTERNATIONAL,
    as_of: datetime | None = None,
    mode: Mode = Mode.EXACT,
) -> dict[str, DataFrame]:
    """Build the five reports from the flat ``REPORT_TABLES``, which must have their declared columns."""
    tables = {**tables, "vuelo": normalize_flight_columns(tables["vuelo"])}
    for name in REPORT_TABLES:
        missing_cols = [
            column
            for column in TABLES[name].columns
            if column not in tables[name].columns
        ]
        if missing_cols:
            raise ValueError(f"{name} lacks {', '.join(missing_cols)}")
    flights = tables["vuelo"]
    airlines = tables["aerolinea"]
    incidents = tables["incidencia"]
    return {
        "resource_failure_ranking": rank_failing_resources(
            incidents,
            tables["recurso"],
            tables[RESOURCE_LINKS],
            days=days,
            as_of=as_of,
            mode=mode,
        ),
        "delay_distribution": delay_distribution_report(
            flights,
            airlines if mode == Mode.EXACT else None,
            flight_type=flight_type,
            mode=mode,
        ),
        "fuel_incident_rate": incident_rate_report(
            flights, airlines, incidents, tables[FLIGHT_LINKS]
        ),
        "fee_revenue_by_category": fee_revenue_by_category_id(
            *(tables[name] for name in FEE_TABLES)
        ),
        "peak_hour_delays": peak_hour_report(flights, mode=mode),
    }


def save_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Save each report to a folder named after it and return its row count and control total."""

    def save_and_summarize(name: str) -> DataFrame:
        # Reports are small and sorted, so write a single file to preserve the row order.
        report = reports[name].coalesce(1)
        if _UNPUBLISHED_KEY in report.columns:
            report = save_result(report, f"{output_dir}/{_WITH_KEYS_DIR}/{name}").drop(
                _UNPUBLISHED_KEY
            )
        saved_df = save_result(report, f"{output_dir}/{name}")
        return saved_df.agg(
            lit(name).alias("reporte"),
            count("*").alias("filas"),
            zeroifnull(F.sum(CONTROL_COLUMNS[name])).alias("control"),
        )

    return union_all(map_concurrently(spark, save_and_summarize, reports))


def read_saved_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a report written by ``save_reports``, including all of its ``REPORT_KEYS``."""
    published_path = f"{output_dir}/{name}"
    keyed_path = f"{output_dir}/{_WITH_KEYS_DIR}/{name}"
    if not is_complete(spark, published_path):
        raise FileNotFoundError(f"{output_dir} holds no {name}")
    return spark.read.parquet(
        keyed_path if _UNPUBLISHED_KEY in REPORT_KEYS[name] else published_path
    )


def load_report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the ``REPORT_TABLES`` from the dataset in ``data_dir``."""
    tables = read_tables_with_inferred_schema(spark, data_dir, *FEE_TABLES, "aerolinea")
    return tables | flatten_collections(
        read_tables_with_inferred_schema(
            spark, data_dir, RESOURCES.name, INCIDENTS.name
        )
    )


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    days: int = WINDOW_DAYS,
    flight_type: str = labels.INTERNATIONAL,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the five reports and save them in ``work_dir`` as the baseline for later runs."""
    tables = load_report_tables(spark, data_dir)
    reports = build_reports(tables, days=days, flight_type=flight_type, as_of=as_of)
    return save_reports(spark, reports, work_dir or new_folder(spark, "reports"))
