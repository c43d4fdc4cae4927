"""Find the published metrics that change between two saved report runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, equal_null, isnull, lit
from pyspark.sql.types import NumericType

from taxiway.functions.columns import first_match
from taxiway.functions.numbers import to_amount
from taxiway.incremental.incidents import IncidentStore
from taxiway.incremental.tickets import upsert_tickets
from taxiway.operators.frames import union_all
from taxiway.plans.report_suite import (
    REPORT_KEYS,
    build_reports,
    read_saved_report,
    load_report_tables,
    save_reports,
)
from taxiway.session import run_concurrently
from taxiway.sources.dataset import AS_OF, read_tables
from taxiway.sources.scratch import new_folder


def compare_runs(spark: SparkSession, baseline_dir: str, fresh_dir: str) -> DataFrame:
    """Return one row per metric that differs between two runs written by ``save_reports``.

    Neither run is modified. Rows are matched by key, never by position. A missing row is treated
    as all nulls, and ``cambio`` indicates whether the row was added, removed or changed. A missing
    report raises an error.
    """
    before = _unpivot_metrics(spark, baseline_dir, "antes")
    after = _unpivot_metrics(spark, fresh_dir, "despues")
    change_type = first_match(
        [(isnull("in_antes"), "alta"), (isnull("in_despues"), "baja")], "cambio"
    )
    return (
        before.join(after, ["reporte", "clave", "columna"], "full")
        .filter(~equal_null("antes", "despues"))
        .select(
            "reporte",
            "clave",
            "columna",
            change_type.alias("cambio"),
            "antes",
            "despues",
        )
    )


def _unpivot_metrics(spark: SparkSession, run_dir: str, value_column: str) -> DataFrame:
    """Unpivot the numeric columns of a saved run into one row per report, key and column."""

    def unpivot_report(name: str) -> DataFrame:
        report = read_saved_report(spark, run_dir, name)
        key_columns = REPORT_KEYS[name]
        metric_columns = [
            f.name
            for f in report.drop(*key_columns).schema
            if isinstance(f.dataType, NumericType)
        ]
        keyed_df = report.select(
            lit(name).alias("reporte"),
            concat_ws("|", *key_columns).alias("clave"),
            *(to_amount(column).alias(column) for column in metric_columns),
        )
        return keyed_df.unpivot(
            ["reporte", "clave"], metric_columns, "columna", value_column
        )

    return union_all(map(unpivot_report, REPORT_KEYS)).withColumn(
        f"in_{value_column}", lit(True)
    )


def report_baseline_diff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the report metrics that applying the delivered tickets and incidents would restate."""
    root = work_dir or new_folder(spark, "restatement")
    tables = load_report_tables(spark, data_dir)
    documents, lines = read_tables(spark, data_dir, "incidencias", "archivo_linea")

    def apply_incident_deliveries() -> dict[str, DataFrame]:
        store = IncidentStore(spark, f"{root}/incidents")
        store.open(documents)
        store.apply(lines)
        incident_tables = {"incidencia": store.incidents, **store.links}
        return {name: table.read() for name, table in incident_tables.items()}

    _, tickets, incidents = run_concurrently(
        spark,
        lambda: save_reports(
            spark, build_reports(tables, as_of=AS_OF), f"{root}/baseline"
        ),
        lambda: upsert_tickets(tables["ticket"], lines, f"{root}/tickets"),
        apply_incident_deliveries,
    )
    fresh_reports = build_reports(
        {**tables, "ticket": tickets, **incidents}, as_of=AS_OF
    )
    save_reports(spark, fresh_reports, f"{root}/fresh")
    return compare_runs(spark, f"{root}/baseline", f"{root}/fresh")
