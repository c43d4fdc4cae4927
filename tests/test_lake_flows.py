"""Tests for lake-wide jobs: the daily flow, snapshot archiving, and report restatements."""

import gzip
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import trim

from taxiway import plans
from taxiway.plans.archive import archive_old_snapshots
from taxiway.plans.ingest import INGEST_FUNCTIONS
from taxiway.plans.lake_catalog import TypedLake
from taxiway.plans.lake_flow import run_lake_flow
from taxiway.plans.restatements import compare_runs
from taxiway.plans.snapshots import read_flights_as_of, store_snapshots
from taxiway.sources import lake as lake_files
from taxiway.sources.catalog import LakeCatalog
from taxiway.sources.dataset import read_table
from taxiway.sources.lake import LakeTable, ReconciliationError
from tests.builders import (
    category,
    day,
    delivered_file_lines,
    flight,
    incident,
    passenger,
    resource,
    ticket,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_rows

FUEL_INCIDENT_FIELDS = {"tipo_incidencia": "Falta_Combustible"}
AIRPORT_TABLES = {
    "categoria_migratoria": [category(1, "", "10.00"), category(2, "", "30.00")],
    "pasajero": [passenger(1, 1), passenger(2, 2)],
    "ticket": [ticket(1, 1, 1), ticket(2, 1, 2)],
    "aerolinea": [{"ruc": "01", "nombre": "Sol", "alianza": ""}],
    "vuelo": [
        flight(1, "04-20 06:00:00.5", "04-20 06:16"),
        flight(2, "04-20 07:00", "04-20 07:16"),
    ],
    "recursos": [resource(1), resource(1), resource(2, None)],
    "incidencias": [
        *[
            incident(
                1, "04-20", "04-20 00:30:59", [1, 1, 2], [1], **FUEL_INCIDENT_FIELDS
            )
        ]
        * 2,
        incident(2, "04-20", resources=[1], descripcion=None),
        incident(3, "04-20 00:00:00.5", resources=[1]),
    ],
}


def test_flow_reports_on_consistent_snapshot_after_failed_run(
    spark, tmp_path, monkeypatch
):
    def run_flow(name, run_date, **tables):
        sources = dict.fromkeys(
            INGEST_FUNCTIONS, write_tables(tmp_path / name, **tables)
        )
        return run_lake_flow(
            spark, sources, str(tmp_path / "lake"), day(run_date), "flow"
        )

    def get_row_counts():
        return [
            spark.table(f"flow.{name}").count()
            for name in ("ticket", "vuelo", "incidencia")
        ]

    run_flow("first", "04-24", vuelo=[flight(9)])
    original_location = LakeCatalog._location

    def fail_on_incident_table(catalog, path):
        if "typed/ms3/incidencia/" in path:
            raise ConnectionError
        return original_location(catalog, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LakeCatalog, "_location", fail_on_incident_table)
        run_flow("second", "04-25", **AIRPORT_TABLES)
    assert get_row_counts() == [0, 1, 0]

    assert_rows_equal(
        run_flow("third", "04-25", **AIRPORT_TABLES),
        [
            ("resource_failure_ranking_lake", "1", 2, Decimal("30.00")),
            ("delay_distribution_lake", "Todo el periodo", 2, Decimal("15.50")),
            ("delay_distribution_lake", "Manana (6-12)", 2, Decimal("15.50")),
            ("fuel_incident_rate", "01", 1, Decimal("500.00")),
            ("publish_fee_revenue_view", "", 1, Decimal("10.00")),
            ("publish_fee_revenue_view", "", 1, Decimal("30.00")),
            (
                "publish_peak_hour_view",
                "HORA PUNTA (06-09h)|Internacional",
                1,
                Decimal("50.00"),
            ),
        ],
    )
    assert get_row_counts() == [2, 2, 3]


def test_flow_parses_each_raw_record_once_and_preserves_edge_cases(
    spark, tmp_path, count_reads
):
    tickets = [
        ticket(1),
        ticket(1),
        ticket(2, None, None, None),
        ticket(None, state=' a,"b"\n'),
    ]
    data_dir = write_tables(tmp_path / "data", **AIRPORT_TABLES | {"ticket": tickets})
    parsed_count = count_reads(lake_files, "read_csv")
    run_lake_flow(
        spark,
        dict.fromkeys(INGEST_FUNCTIONS, data_dir),
        f"{tmp_path}/lake",
        day("04-25"),
        "once",
    )

    lake = TypedLake(spark, f"{tmp_path}/lake", "once")
    row_counts = {
        path.name: lake.read(path.name).count()
        for path in tmp_path.glob("lake/typed/*/*")
    }
    assert (
        len(row_counts) == 13 and row_counts["checkin"] == row_counts["aeronave"] == 0
    )
    assert_rows_equal(
        spark.table("once.ticket").select("id_ticket", "id_vuelo", "estado_boarding"),
        [
            (1, 1, "Embarcado"),
            (1, 1, "Embarcado"),
            (2, None, ""),
            (None, 1, ' a,"b"\n'),
        ],
    )
    assert parsed_count.value == sum(row_counts.values())


def test_raw_row_count_mismatch_blocks_publishing_all_typed_tables(
    spark, tmp_path, monkeypatch
):
    original_write_csv = lake_files.write_csv

    def write_csv_dropping_ticket(df, folder, style, verify):
        truncated_df = df.limit(1) if "id_ticket" in df.columns else df
        return original_write_csv(
            truncated_df, folder, style, lambda staged, _: verify(staged, df.count())
        )

    sources = dict.fromkeys(
        INGEST_FUNCTIONS, write_tables(tmp_path / "data", **AIRPORT_TABLES)
    )
    monkeypatch.setattr(lake_files, "write_csv", write_csv_dropping_ticket)
    with pytest.raises(ReconciliationError, match="ticket: 2 rows read but 1 written"):
        run_lake_flow(spark, sources, f"{tmp_path}/lake", day("04-25"), "lossy")
    lake = TypedLake(spark, f"{tmp_path}/lake", "lossy")
    assert not any(
        lake.snapshots(name).dates() for name in ("ticket", "vuelo", "incidencia")
    )
    assert not (tmp_path / "lake/raw/ms1").exists()


def test_flow_compresses_csv_losslessly_to_under_half_the_size(spark, tmp_path):
    def read_sorted_lines(files, opener):
        lines = []
        for path in files:
            with opener(path, "rb") as file:
                lines += [(path.parents[1].name, line) for line in file]
        return sorted(lines)

    def get_total_bytes(files):
        return sum(path.stat().st_size for path in files)

    tickets = [ticket(ticket_id, 1, 1 + ticket_id % 2) for ticket_id in range(2000)]
    data_dir = write_tables(tmp_path / "data", **AIRPORT_TABLES | {"ticket": tickets})
    sources = dict.fromkeys(INGEST_FUNCTIONS, data_dir)
    run_lake_flow(spark, sources, f"{tmp_path}/flow", day("04-25"), "compact_flow")
    plans.ingest_passenger_system(spark, data_dir, f"{tmp_path}/plain")
    plans.ingest_flight_system(spark, data_dir, f"{tmp_path}/plain")
    plans.ingest_infrastructure_system(spark, data_dir, f"{tmp_path}/plain")

    gzip_files, plain_files = (
        list(tmp_path.glob(f"{lake}/raw/*/*/*/part-*")) for lake in ("flow", "plain")
    )
    assert get_total_bytes(gzip_files) < get_total_bytes(plain_files) / 2
    assert read_sorted_lines(gzip_files, gzip.open) == read_sorted_lines(
        plain_files, open
    )
    typed_files = tmp_path.glob("flow/typed/*/*/*/*/part-*")
    assert {tuple(path.suffixes[-2:]) for path in typed_files} == {
        (".zstd", ".parquet")
    }


def test_as_of_reads_are_unchanged_by_failed_interrupted_or_completed_archiving(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def collect_snapshots():
        return [
            sorted(collect_rows(read_flights_as_of(table, day(d))), key=repr)
            for d in ("04-01", "04-19")
        ]

    def list_archived_files():
        return set(Path(table.archive.folder(day("04-07"))).iterdir())

    table = LakeTable(spark, str(tmp_path), "ms2", "vuelo")
    original_write = LakeTable.write
    store_snapshots(table, read_table(spark, awkward_dir, "vuelo_lake"))
    expected = collect_snapshots()

    def write_trimmed(target, df, *args, **kwargs):
        return original_write(
            target, df.withColumn("estado", trim("estado")), *args, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(LakeTable, "write", write_trimmed)
        archive_old_snapshots(table, day("04-25"))
    assert len(table.locations()) == 4 and not table.archive.locations()

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(LakeTable, "withdraw")
        archive_old_snapshots(table, day("04-25"))
    archived_files = list_archived_files()
    assert collect_snapshots() == expected

    locations_df = archive_old_snapshots(table, day("12-31")).select(
        "fecha_snapshot", "ubicacion"
    )
    assert [location for _, location in sorted(collect_rows(locations_df))] == [
        "archivo"
    ] * 3 + ["lago"]
    assert [path.name for path in (tmp_path / "raw/ms2/vuelo").iterdir()] == [
        "2026-04-21"
    ]
    assert collect_snapshots() == expected and list_archived_files() == archived_files


def test_baseline_diff_matches_rows_by_id_and_lists_each_changed_metric(
    spark, tmp_path
):
    reopened_json = (
        '{"id":1,"gravedad":"Leve","descripcion":"","tipo_incidencia":"Otro",'
    )
    reopened_json += (
        '"fecha_reporte":"2026-04-20T00:00:00Z","afecta_recursos":[{"recurso_id":2}]}'
    )
    tables = AIRPORT_TABLES | {
        "incidencias": [
            incident(1, "04-20", "04-21", [1], [1], **FUEL_INCIDENT_FIELDS)
        ],
        "archivo_linea": delivered_file_lines(
            "ticket", "04-25", ["header", "3,1,2026-02-01,Check-in,1,1"]
        )
        + delivered_file_lines("incidencias", "04-26", [reopened_json]),
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    changes = collect_rows(plans.report_baseline_diff(spark, data_dir, str(tmp_path)))
    counts = {
        "incidencias_total": 1,
        "severidad_ponderada": 1,
        "incidencias_criticas": 0,
    }
    removed = counts | {
        "incidencias_abiertas": 0,
        "pct_abiertas": 0,
        "tpr_minutos_promedio": 1440,
    }
    added = counts | {"incidencias_abiertas": 1, "pct_abiertas": 100}
    assert len(changes) == 19 and set(changes) == {
        ("fee_revenue_by_category", "1", "pasajeros", "cambio", 1, 2),
        ("fee_revenue_by_category", "1", "recaudacion_soles", "cambio", 10, 20),
        ("fee_revenue_by_category", "1", "share_pct", "cambio", 25, 40),
        ("fee_revenue_by_category", "2", "share_pct", "cambio", 75, 60),
        ("fuel_incident_rate", "01", "incidencias_combustible", "cambio", 1, 0),
        ("fuel_incident_rate", "01", "vuelos_afectados", "cambio", 1, 0),
        ("fuel_incident_rate", "01", "tasa_por_1000_vuelos", "cambio", 500, 0),
        ("fuel_incident_rate", "01", "pct_vuelos_afectados", "cambio", 50, 0),
        *(
            ("resource_failure_ranking", "1", metric, "baja", old, None)
            for metric, old in removed.items()
        ),
        *(
            ("resource_failure_ranking", "2", metric, "alta", None, new)
            for metric, new in added.items()
        ),
    }
    assert compare_runs(spark, f"{tmp_path}/fresh", f"{tmp_path}/fresh").isEmpty()
    with pytest.raises(FileNotFoundError, match="resource_failure_ranking"):
        compare_runs(spark, f"{tmp_path}/baseline", f"{tmp_path}/never")
