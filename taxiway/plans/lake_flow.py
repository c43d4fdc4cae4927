"""End-to-end daily job: ingest into the lake, update the catalog and views, run the five reports."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit

from taxiway.functions.flights import Mode
from taxiway.functions.numbers import to_amount
from taxiway.operators.frames import create_empty_df, union_all
from taxiway.plans.ingest import INGEST_FUNCTIONS, IngestRun
from taxiway.plans.lake_catalog import TypedLake
from taxiway.plans.views import create_fee_revenue_view, create_peak_hour_view
from taxiway.reports.delays import delay_distribution_report
from taxiway.reports.fuel import incident_rate_report
from taxiway.reports.resources import rank_failing_resources
from taxiway.schemas import TABLES
from taxiway.session import map_concurrently
from taxiway.sources.catalog import LakeCatalog
from taxiway.sources.folders import mark_complete, save_result
from taxiway.sources.lake import Zone
from taxiway.sources.systems import extract_system
from taxiway.transforms.conform import cast_snapshot
from taxiway.transforms.documents import FLIGHT_LINKS, RESOURCE_LINKS

FLOW_DATABASE = "airport"

# Maps each report to its (key columns, count column, value column) in the summary.
_SUMMARY_COLUMNS = {
    "resource_failure_ranking_lake": (
        ["recurso_id"],
        "incidencias_total",
        "tpr_minutos_promedio",
    ),
    "delay_distribution_lake": (["categoria"], "vuelos", "retraso_promedio_min"),
    "fuel_incident_rate": (["ruc"], "vuelos_afectados", "tasa_por_1000_vuelos"),
    "publish_fee_revenue_view": (["categoria"], "pasajeros", "recaudacion_soles"),
    "publish_peak_hour_view": (
        ["franja", "tipo"],
        "vuelos_retrasados",
        "pct_retrasados",
    ),
}


def run_lake_flow(
    spark: SparkSession,
    sources: Mapping[str, str],
    destination: str,
    run_date: date,
    database: str = FLOW_DATABASE,
    *,
    compressed: bool = True,
) -> DataFrame:
    """Ingest and publish all systems for a date, save the reports, and return their summary.

    ``sources`` maps each system to a location accepted by ``extract_system``. Every table is
    ingested, cast and reconciled before the catalog is updated atomically. After a failure, readers
    still see the last complete date and the run is safe to retry.

    Each date adds a full copy of every table, so the raw CSV is gzipped unless ``compressed`` is
    false. It is parsed only once: the read-back pass also writes the typed table, which is not
    visible to readers until all systems have been ingested.
    """
    typed_folders: dict[str, str] = {}

    def write_typed_snapshot(name: str, raw_df: DataFrame) -> None:
        typed_folders[name] = lake.store(
            name, cast_snapshot(raw_df, TABLES[name]), run_date, pending=True
        )

    run = IngestRun(
        run_date, destination, compressed=compressed, consumer=write_typed_snapshot
    )
    lake = TypedLake(spark, destination, database)

    def ingest_system(system: str) -> list[tuple[str, str | None]]:
        manifest = INGEST_FUNCTIONS[system](
            spark, extract_system(spark, system, sources[system]), run
        )
        return manifest.select("tabla", "ruta").collect()

    def write_empty_snapshot(name: str) -> None:
        if raw_folders[name]:
            write_typed_snapshot(name, lake.snapshots(name, Zone.RAW).read(run_date))
        else:
            empty_df = create_empty_df(spark, TABLES[name].schema)
            typed_folders[name] = lake.store(name, empty_df, run_date, pending=True)

    raw_folders = dict(
        row
        for rows in map_concurrently(spark, ingest_system, INGEST_FUNCTIONS)
        for row in rows
    )
    map_concurrently(
        spark, write_empty_snapshot, raw_folders.keys() - typed_folders.keys()
    )
    for folder in typed_folders.values():
        mark_complete(spark, folder)
    lake.catalog.register_together(
        {n: (typed_folders[n], TABLES[n].schema) for n in raw_folders}
    )
    reports = _build_catalog_reports(
        lake.catalog, datetime.combine(run_date, time.min, UTC)
    )

    def save_and_summarize(name: str) -> DataFrame:
        key_cols, count_col, value_col = _SUMMARY_COLUMNS[name]
        saved_df = save_result(
            reports[name].coalesce(1), f"{destination}/reports/{run_date}/{name}"
        )
        return saved_df.select(
            lit(name).alias("reporte"),
            concat_ws("|", *key_cols).alias("clave"),
            col(count_col).alias("cantidad"),
            to_amount(value_col).alias("valor"),
        )

    return union_all(map_concurrently(spark, save_and_summarize, reports))


def _build_catalog_reports(
    catalog: LakeCatalog, as_of: datetime
) -> dict[str, DataFrame]:
    """Publish both views and build all five reports using only catalog tables."""
    flights = catalog.table("vuelo")
    incidents = catalog.table("incidencia")
    get_table = catalog.table
    fee_revenue = create_fee_revenue_view(catalog)
    peak_hours = create_peak_hour_view(catalog)
    return {
        "resource_failure_ranking_lake": rank_failing_resources(
            incidents,
            get_table("recurso"),
            get_table(RESOURCE_LINKS),
            as_of=as_of,
            mode=Mode.LAKE,
        ),
        "delay_distribution_lake": delay_distribution_report(flights, mode=Mode.LAKE),
        "fuel_incident_rate": incident_rate_report(
            flights, get_table("aerolinea"), incidents, get_table(FLIGHT_LINKS)
        ),
        "publish_fee_revenue_view": fee_revenue.orderBy(
            desc("recaudacion_soles"), "categoria"
        ),
        "publish_peak_hour_view": peak_hours.orderBy("franja", "tipo"),
    }
