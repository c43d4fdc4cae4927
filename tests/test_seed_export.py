"""Tests for the seed export, using an airport dataset small enough to verify by hand."""

import json
import re
import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from taxiway import plans
from taxiway.plans import seed_export
from taxiway.plans.warehouse import Warehouse
from taxiway.quality.integrity import DECLARED_RELATIONSHIPS, count_orphans
from taxiway.schemas import COLLECTIONS, TABLES, get_system_tables
from taxiway.sources import scratch
from taxiway.sources.scratch import Staged, materialize
from tests.builders import (
    utc_timestamp,
    category,
    checkin,
    day,
    delivered_file_lines,
    flight,
    incident,
    passenger,
    resource,
    ticket,
    write_tables,
)
from tests.compare import assert_rows_equal, get_final_plan, collect_rows

STAFF_CSV_LINES = ["header", '1,"",Prueba,1990-01-01', "1,Otra,Prueba,1990-01-01"]
AIRPORT_TABLES = {
    "categoria_migratoria": [category(1, "Nacional", "10.00")],
    "pasajero": [passenger(10), passenger(20, category=9)],
    "aerolinea": [{"ruc": "01", "nombre": 'Sol, "el"\n', "alianza": ""}],
    "aeronave": [
        {"placa": "P-1", "modelo": "M", "fabricante": "F", "capacidad": 2, "clase": "C"}
    ],
    "vuelo": [flight(100), flight(200, ruc_aerolinea="1"), flight(300)],
    "ticket": [ticket(1, 100, 10), ticket(2, 200, 10), ticket(3, 100, 20)],
    "checkin": [
        checkin(ticket_id, utc_timestamp("03-02 08:00"), bags=True)
        for ticket_id in (1, 2, 3, 4)
    ],
    "recursos": [resource(5), resource(5), resource(6, None), resource(6, None)],
    "incidencias": [
        *[incident(7, resources=[6, 5, None, 5], flights=[300, 200, 100, 300])] * 2,
        incident(8, afecta_recursos=None, flights=[200]),
        incident(9, gravedad=None),
    ],
    "asignaciones": [
        {"vuelo_id": flight_id, "recurso_id": resource_id}
        for flight_id, resource_id in [(100, 5), (100, 6), (200, 5), (None, 5)] * 2
    ],
    "archivo_linea": delivered_file_lines("empleado", "04-25", STAFF_CSV_LINES)
    + delivered_file_lines("tripulacion", "04-25", ["header", "1,L1", "2,L2"])
    + delivered_file_lines(
        "opera_tripulacion", "04-25", ["header", "1,100", "1,200", "2,100", "1,100"]
    )
    + delivered_file_lines(
        "equipaje", "04-25", ["header", "B1,20,10,100", "B2,20,20,100"]
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("airport"), **AIRPORT_TABLES)


def test_dropped_rows_cascade_and_export_passes_strict_load(spark, data_dir, tmp_path):
    summary_df = plans.export_seed_files(spark, data_dir, f"{tmp_path}/seeds")
    assert {name: tuple(metrics) for name, *metrics in collect_rows(summary_df)} == {
        "categoria_migratoria": (1, 0, 1),
        "persona": (2, 0, 30),
        "pasajero": (1, 1, 11),
        "ticket": (1, 2, 111),
        "checkin": (1, 3, 1),
        "equipaje": (1, 1, 110),
        "aerolinea": (1, 0, 0),
        "aeronave": (1, 0, 0),
        "asiento": (2, 0, 0),
        "empleado": (1, 0, 1),
        "tripulacion": (1, 1, 1),
        "operativo_tierra": (0, 0, 0),
        "vuelo": (2, 1, 400),
        "opera_tripulacion": (1, 2, 101),
        "recursos": (1, 1, 5),
        "incidencias": (2, 1, 420),
        "asignaciones": (1, 3, 105),
    }
    checkin_csv = "".join(
        path.read_text() for path in tmp_path.glob("seeds/ms1/checkin/*.csv")
    )
    assert "\n1,2026-03-02T08:00:00Z,C1,1\n" in checkin_csv

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    table_specs = [
        *COLLECTIONS.values(),
        *get_system_tables("ms1"),
        *get_system_tables("ms2"),
    ]
    warehouse.load_inbox(f"{tmp_path}/seeds", table_specs, day("04-25"), strict=True)
    assert_rows_equal(warehouse.read("aerolinea"), [("01", 'Sol, "el"\n', "")])
    orphans_df = count_orphans(
        {name: warehouse.read(name) for name in TABLES}, DECLARED_RELATIONSHIPS
    )
    assert {count for (count,) in collect_rows(orphans_df.select("huerfanas"))} == {0}


def test_single_system_export_resolves_cross_system_keys_and_is_idempotent(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        summary_df = plans.export_seed_files(
            spark, data_dir, str(tmp_path), system="ms3"
        )
    assert summary_df.count() == 3 and [path.name for path in tmp_path.iterdir()] == [
        "ms3"
    ]
    files = tmp_path.glob("ms3/incidencias/part-*")
    incidents = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert sorted(
        (i["id"], i["afecta_recursos"], i["retrasa_vuelos"]) for i in incidents
    ) == [
        (7, [{"recurso_id": 5}], [{"vuelo_id": 300}, {"vuelo_id": 100}]),
        (8, [], []),
    ]
    with pytest.raises(ValueError, match="ms4"):
        plans.export_seed_files(spark, data_dir, str(tmp_path), system="ms4")


def test_only_parent_keys_are_written_to_scratch(
    spark, data_dir, tmp_path, monkeypatch
):
    column_counts = []
    original_write_new = scratch.write_new

    def count_columns_and_write(df, folder, /, **metrics):
        column_counts.append(len(df.columns))
        return original_write_new(df, folder, **metrics)

    monkeypatch.setattr(scratch, "write_new", count_columns_and_write)
    plans.export_seed_files(spark, data_dir, str(tmp_path))
    assert column_counts == [1] * len(
        {relationship.parent for relationship in seed_export.RELATIONSHIPS}
    )


def test_special_character_null_and_duplicate_keys_match_exactly(spark, tmp_path):
    rucs = ["", " 01 ", '"', '""', "a,b", "a\r\nb", "c\rd", "e\nf\n"]
    rucs += ["\\", "#", "\ufeffé", "g\0", "\0"]
    unmatched_rucs = [None, "01", "a\nb", "c\nd", "é", "g"]
    max_long = 2**63 - 1
    flights = [
        flight(max_long - n, ruc_aerolinea=ruc)
        for n, ruc in enumerate(rucs + unmatched_rucs)
    ]
    tables = AIRPORT_TABLES | {
        "aerolinea": [
            {"ruc": ruc, "nombre": None, "alianza": None} for ruc in [*rucs, None]
        ],
        "vuelo": flights,
        "ticket": [ticket(ticket_id, max_long, 10) for ticket_id in (1, 1, None)]
        + [ticket(2, None, 10)],
        "checkin": [
            checkin(ticket_id, utc_timestamp("03-02 08:00"))
            for ticket_id in (1, 2, None)
        ],
    }
    summary_df = plans.export_seed_files(spark, write_tables(tmp_path, **tables))
    metrics_by_table = {
        name: tuple(metrics) for name, *metrics in collect_rows(summary_df)
    }
    assert metrics_by_table["aerolinea"] == (len(rucs) + 1, 0, 0)
    valid_flights = flights[: len(rucs)]
    assert metrics_by_table["vuelo"] == (
        len(valid_flights),
        len(unmatched_rucs),
        sum(row["id"] for row in valid_flights),
    )
    # The ticket with a null id is exported but does not contribute to the checksum.
    assert metrics_by_table["ticket"] == (3, 1, 2 * (1 + max_long + 10))
    assert metrics_by_table["checkin"] == (2, 2, 2)


def test_empty_dataset_reports_zero_rows_for_every_table(spark, empty_dir):
    summary_df = plans.export_seed_files(spark, empty_dir)
    assert collect_rows(summary_df) == [
        (name, 0, 0, 0) for name in seed_export.SYSTEM_BY_TABLE
    ]


def test_child_table_failure_on_rerun_preserves_parent_files(spark, data_dir, tmp_path):
    tables = seed_export.load_source_tables(spark, data_dir)
    seed_export.export_systems(spark, tables, str(tmp_path), "ms1")
    files_before = set(tmp_path.glob("ms1/*/part-*"))
    failing_col = raise_error("lost").cast("string")
    tables["checkin"] = tables["checkin"].withColumn("counter", failing_col)
    with pytest.raises(PySparkException, match="lost"):
        seed_export.export_systems(spark, tables, str(tmp_path), "ms1")
    assert files_before and set(tmp_path.glob("ms1/*/part-*")) == files_before


def test_large_key_sets_are_not_broadcast_despite_small_files(
    spark, data_dir, monkeypatch
):
    joins, stdout_lock = set(), threading.Lock()

    def record_joins_and_stage(df, **metrics):
        # Tables are staged concurrently and plans are captured from stdout, so serialize access.
        with stdout_lock:
            plan = get_final_plan(df.limit(9))
        joins.update(re.findall(r"(\w+Join) \[(?:~|coalesce\()(\w+)#", plan))
        return Staged(df, **metrics)

    tables = seed_export.load_source_tables(spark, data_dir)
    single_flight_df = tables["vuelo"].filter("id = 100").drop("id")
    tables["vuelo"] = materialize(
        spark.range(150_000).filter("id != 200").crossJoin(single_flight_df)
    )
    monkeypatch.setattr(seed_export, "Staged", record_joins_and_stage)
    resolved = seed_export.resolve_references(spark, tables, ["ticket", "incidencias"])

    assert {join for join in joins if "vuelo" in join[1]} == {
        ("SortMergeJoin", "id_vuelo"),
        ("SortMergeJoin", "vuelo_id"),
    }
    assert ("BroadcastHashJoin", "id_categoria") in joins
    assert_rows_equal(resolved["ticket"].rows.select("id_ticket"), [(1,)])
    delayed_flights_df = resolved["incidencias"].rows.select(
        "id", "retrasa_vuelos.vuelo_id"
    )
    assert_rows_equal(delayed_flights_df, [(7, [300, 100]), (8, [])])
