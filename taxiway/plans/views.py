"""The two reports that are published as catalog views.

Views are stored as SQL text, so any catalog client can query them without this library, and they
stay current when their underlying tables are repointed to a newer snapshot.
"""

from pyspark.sql import DataFrame, SparkSession

from taxiway import labels
from taxiway.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    OFF_PEAK,
    PEAK_BANDS,
    TRAVELLING_STATES,
)
from taxiway.functions.times import MINUTE
from taxiway.plans.lake_catalog import TypedLake
from taxiway.reports.delays import PERCENTILE_ACCURACY
from taxiway.sources.catalog import LakeCatalog
from taxiway.sources.dataset import RUN_DATE, SCHEMAS, read_table, table_path
from taxiway.sources.scratch import new_folder
from taxiway.transforms.conform import (
    to_flight_table,
    list_snapshot_dates,
    get_snapshot,
)

REPORT_DATABASE = "airport_reports"
FEE_REVENUE_VIEW = "vw_recaudacion_tuua"
PEAK_HOUR_VIEW = "vw_retrasos_hora_punta"


def create_fee_revenue_view(catalog: LakeCatalog) -> DataFrame:
    """Create or replace the view of airport-fee revenue per category, and return it."""
    states_sql = ", ".join(f"'{state}'" for state in TRAVELLING_STATES)
    query = f"""
        WITH holders AS (
            SELECT id_persona, count(*) AS tickets
            FROM {catalog.full_name("ticket")}
            WHERE estado_boarding IN ({states_sql})
              AND id_vuelo IN (
                  SELECT id FROM {catalog.full_name("vuelo")} WHERE estado != '{labels.CANCELLED}')
            GROUP BY id_persona
        ), billed AS (
            SELECT id_categoria AS id, sum(tickets) AS pasajeros
            FROM holders JOIN {catalog.full_name("pasajero")} USING (id_persona)
            GROUP BY id_categoria
        ), priced AS (
            SELECT nombre AS categoria, tarifa AS tarifa_tuua_soles, pasajeros,
                   CAST(tarifa * pasajeros AS DECIMAL(20, 2)) AS recaudacion_soles
            FROM billed JOIN {catalog.full_name("categoria_migratoria")} USING (id)
        )
        SELECT *, {_rounded_ratio_sql("recaudacion_soles", "sum(recaudacion_soles) OVER ()", 100)} AS share_pct
        FROM priced
    """
    return catalog.publish_view(FEE_REVENUE_VIEW, query)


def create_peak_hour_view(catalog: LakeCatalog) -> DataFrame:
    """Create or replace the view of peak-hour delays, in lake mode, and return it."""
    peak_cases_sql = " ".join(
        f"WHEN utc_hour BETWEEN {start_hour} AND {end_hour} THEN '{label}'"
        for label, (start_hour, end_hour) in PEAK_BANDS.items()
    )
    delayed_count_sql = (
        f"count_if(estado = '{labels.DELAYED}' OR minutes > {DELAY_THRESHOLD_MINUTES})"
    )
    query = f"""
        SELECT CASE {peak_cases_sql} ELSE '{OFF_PEAK}' END AS franja,
               tipo,
               count(*) AS vuelos,
               {delayed_count_sql} AS vuelos_retrasados,
               {_rounded_ratio_sql(delayed_count_sql, "count(*)", 100)} AS pct_retrasados,
               {_rounded_ratio_sql("sum(minutes)", "count(minutes)")} AS retraso_promedio_min,
               double(percentile_approx(minutes, 0.9, {PERCENTILE_ACCURACY})) AS retraso_p90_min
        FROM (
            SELECT estado, tipo,
                   pmod(unix_seconds(hora_programada), 86400) div 3600 AS utc_hour,
                   (unix_micros(hora_real) - unix_micros(hora_programada)) div {MINUTE} AS minutes
            FROM {catalog.full_name("vuelo")}
            WHERE estado != '{labels.CANCELLED}' AND hora_programada IS NOT NULL
        )
        GROUP BY ALL
    """
    return catalog.publish_view(PEAK_HOUR_VIEW, query)


def create_views(catalog: LakeCatalog) -> None:
    """Create or replace both views."""
    create_fee_revenue_view(catalog)
    create_peak_hour_view(catalog)


def _rounded_ratio_sql(numerator: str, denominator: str, multiplier: int = 1) -> str:
    """Return the SQL equivalent of ``functions.numbers.rounded_ratio``."""
    scaled_numerator = f"CAST({numerator} AS DECIMAL(30, 2)) * {multiplier * 1000}"
    return f"round(({scaled_numerator}) div nullif({denominator}, 0), -1) / 1000"


def _build_latest_flights_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None, database: str
) -> LakeCatalog:
    lake = TypedLake(spark, work_dir or new_folder(spark, "lake"), database)
    snapshots = read_table(spark, data_dir, "vuelo_lake")
    latest_date = max(list_snapshot_dates(snapshots), default=RUN_DATE)
    lake.publish(
        "vuelo", to_flight_table(get_snapshot(snapshots, latest_date)), latest_date
    )
    return lake.catalog


def publish_fee_revenue_view(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str = REPORT_DATABASE,
) -> DataFrame:
    """Publish the fee revenue view over the latest flight snapshot, and return it.

    The passenger tables are already Parquet, so they are registered in place.
    """
    catalog = _build_latest_flights_catalog(spark, data_dir, work_dir, database)
    for name in ("ticket", "pasajero", "categoria_migratoria"):
        catalog.register(name, table_path(data_dir, name), SCHEMAS[name])
    return create_fee_revenue_view(catalog)


def publish_peak_hour_view(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str = REPORT_DATABASE,
) -> DataFrame:
    """Publish the peak-hour delay view over the latest flight snapshot, and return it."""
    return create_peak_hour_view(
        _build_latest_flights_catalog(spark, data_dir, work_dir, database)
    )
