"""Tests for the outputs of multi-step jobs and their behavior when rerun or interrupted."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from taxiway import plans, quality, reports
from taxiway.plans import ingest
from taxiway.plans.ingest import IngestRun
from taxiway.plans.reconciliation import compare_with_lake
from taxiway.plans.report_suite import (
    CONTROL_COLUMNS,
    REPORT_TABLES,
    build_reports,
    save_reports,
)
from taxiway.plans.views import FEE_REVENUE_VIEW, PEAK_HOUR_VIEW
from taxiway.plans.warehouse import Warehouse, flatten_to_csv
from taxiway.schemas import COLLECTIONS, RESOURCES, TABLES
from taxiway.sources.catalog import LakeCatalog
from taxiway.sources.dataset import read_tables_by_name
from taxiway.sources.lake import LakeTable, ReconciliationError
from taxiway.transforms.deliveries import BadLineError
from tests.builders import (
    utc_timestamp,
    checkin,
    day,
    delivered_file_lines,
    flight,
    make_df,
    incident,
    resource,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_rows


def read_csv_lines(directory: Path) -> set[str]:
    return {
        line
        for path in directory.glob("*.csv")
        for line in path.read_text().splitlines()
    }


class TestIngest:
    def test_destination_is_required_unless_dry_run(self):
        with pytest.raises(ValueError, match="destination"):
            IngestRun(day("04-25"))

    def test_dry_run_writes_only_locally_and_skips_empty_tables(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path / "data", incidencias=[incident(1, resources=[5])]
        )
        run = IngestRun(
            day("04-25"), str(tmp_path / "lake"), True, str(tmp_path / "local")
        )
        ingest.ingest_infrastructure(
            spark, read_tables_by_name(spark, data_dir, *COLLECTIONS), run
        )
        assert not (tmp_path / "lake").exists()
        written_tables = {path.name for path in (tmp_path / "local/raw/ms3").iterdir()}
        assert written_tables == {"incidencia", "incidencia_afecta_recurso"}

    def test_each_system_uses_its_own_csv_format_and_keeps_undeclared_columns(
        self, spark, tmp_path
    ):
        df = make_df(
            spark,
            "checkin",
            [checkin(1, utc_timestamp("04-25 06:15"), "a,b", bags=True)],
        )
        tables = {
            "checkin": df.withColumn("nueva", lit(utc_timestamp("04-25 06:15:00.25")))
        }
        run = IngestRun(day("04-25"), str(tmp_path))
        ingest.ingest_passengers(spark, tables, run)
        ingest.ingest_flights(spark, tables, run)
        header = "id_ticket,fecha_hora,counter,con_equipaje,nueva"
        assert read_csv_lines(tmp_path / "raw/ms1/checkin/2026-04-25") == {
            header,
            '1,2026-04-25T06:15:00Z,"a,b",1,2026-04-25T06:15:00.25Z',
        }
        assert read_csv_lines(tmp_path / "raw/ms2/checkin/2026-04-25") == {
            header,
            '1,2026-04-25 06:15:00+00:00,"a,b",1,2026-04-25 06:15:00.25+00:00',
        }

    def test_rerun_after_interruption_overwrites_date_partition_and_quarantine(
        self, spark, tmp_path
    ):
        documents = [incident(1, descripcion="a,b"), incident(2, gravedad=None)]
        data_dir = write_tables(tmp_path / "data", incidencias=documents)
        lake_dir = tmp_path / "lake"
        plans.ingest_infrastructure_system(
            spark, data_dir, str(lake_dir), run_date=day("04-24")
        )
        partition_dir = lake_dir / "raw/ms3/incidencia/2026-04-25"
        (partition_dir / "_temporary").mkdir(parents=True)
        (partition_dir / "part-left-over.csv").write_text("id\n99\n")
        manifests = [
            collect_rows(
                plans.ingest_infrastructure_system(spark, data_dir, str(lake_dir))
            )
            for _ in "12"
        ]
        assert manifests[0] == manifests[1]
        assert read_csv_lines(partition_dir) == read_csv_lines(
            partition_dir.with_name("2026-04-24")
        )
        assert "1,Leve,a;b,Otro,2026-03-02T10:00:00+00:00," in read_csv_lines(
            partition_dir
        )
        quarantined = pq.read_table(lake_dir / "quarantine/ms3/incidencias/2026-04-25")
        assert quarantined["id"].to_pylist() == [2]

    def test_row_count_mismatch_fails_the_run_before_publishing(
        self, spark, tmp_path, lose_rows
    ):
        def run_ingest(run_date, *flight_ids):
            tables = {"vuelo": make_df(spark, "vuelo", list(map(flight, flight_ids)))}
            ingest.ingest_flights(
                spark, tables, IngestRun(day(run_date), str(tmp_path))
            )

        run_ingest("04-25", 7)
        lose_rows()
        for run_date in ("04-25", "04-26"):
            with pytest.raises(
                ReconciliationError, match="vuelo: 2 rows read but 1 written"
            ):
                run_ingest(run_date, 1, 2)
        table = LakeTable(spark, str(tmp_path), "ms2", "vuelo")
        assert_rows_equal(
            table.read(table.date_as_of(day("04-30"))).select("id"), [("7",)]
        )

    def test_empty_passenger_rerun_removes_date_partition(self, spark, tmp_path):
        run = IngestRun(day("04-25"), str(tmp_path))
        for rows in ([checkin(1, utc_timestamp("04-25"))], []):
            tables = {"checkin": make_df(spark, "checkin", rows)}
            manifest = ingest.ingest_passengers(spark, tables, run)
        assert_rows_equal(manifest, [("checkin", None, 0, 0, 0)])
        assert not (tmp_path / "raw/ms1/checkin/2026-04-25").exists()
        assert (
            len(list(tmp_path.glob("_reruns/raw/ms1/checkin/2026-04-25-*/replaced")))
            == 1
        )

    def test_reconciliation_detects_value_mismatch_when_row_counts_match(
        self, spark, tmp_path
    ):
        original = {
            "vuelo": make_df(spark, "vuelo", [flight(1, origen="", destino="X")])
        }
        swapped = {
            "vuelo": make_df(spark, "vuelo", [flight(1, origen="X", destino="")])
        }
        ingest.ingest_flights(spark, original, IngestRun(day("04-25"), str(tmp_path)))
        assert_rows_equal(
            compare_with_lake(original, str(tmp_path), day("04-25")),
            [("vuelo", 1, 1, True)],
        )
        assert_rows_equal(
            compare_with_lake(swapped, str(tmp_path), day("04-25")),
            [("vuelo", 1, 1, False)],
        )


class TestWarehouse:
    def test_keeps_first_record_per_key_and_failed_strict_load_changes_nothing(
        self, spark, tmp_path
    ):
        def load_files(*files, **options):
            lines = [
                line
                for file in files
                for line in delivered_file_lines("tripulacion", *file)
            ]
            warehouse.load(
                make_df(spark, "archivo_linea", lines),
                [TABLES["tripulacion"]],
                **options,
            )

        warehouse = Warehouse(spark, str(tmp_path))
        for _ in range(2):
            load_files(
                ("04-26", ["header", "7,late", "x,bad"]),
                ("04-25", ["header", "007,early"]),
            )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/cuarentena/tripulacion").select(
                "linea", "texto", "motivo"
            ),
            [(2, "7,late", "clave"), (3, "x,bad", "tipo")],
        )
        with pytest.raises(BadLineError, match="line 3: clave"):
            load_files(("04-27", ["header", "8,a", "8,a"]), strict=True)
        assert_rows_equal(warehouse.read("tripulacion"), [(7, "early")])

    def test_document_violating_table_schema_is_quarantined(self, spark, tmp_path):
        def make_bridge_json(resource_id, name="n", length=40.5, max_class="C"):
            bridge_fields = {"longitud": length, "clase_max": max_class}
            return json.dumps(
                resource(resource_id, nombre_tecnico_locacion=name, manga=bridge_fields)
            )

        valid_docs = [
            make_bridge_json(1, "ñ" * 100),
            make_bridge_json(2, length=-9999.994),
            make_bridge_json(3, max_class="C" * 10),
        ]
        invalid_docs = [
            make_bridge_json(1, "n" * 101),
            make_bridge_json(4, length=9999.995),
            make_bridge_json(5, max_class="C" * 11),
        ]
        lines_df = make_df(
            spark,
            "archivo_linea",
            delivered_file_lines("recursos", "04-25", invalid_docs + valid_docs),
        )
        flatten_to_csv(lines_df, f"{tmp_path}/flat")
        expected_lines = {f"1,{'n' * 101},manga,,40.5,C,,", "4,n,manga,,9999.995,C,,"}
        assert expected_lines < read_csv_lines(tmp_path / "flat/recurso")

        warehouse = Warehouse(spark, str(tmp_path))
        with pytest.raises(BadLineError, match="line 1: longitud"):
            warehouse.load(lines_df, [RESOURCES], strict=True)
        assert not (tmp_path / "ms3").exists()
        assert_rows_equal(
            warehouse.load(lines_df, [RESOURCES]), [("ms3.recurso", 3, 0, 3)]
        )
        loaded_df = warehouse.read("recurso").select(
            "id", col("longitud").cast("string")
        )
        assert_rows_equal(loaded_df, [(1, "40.50"), (2, "-9999.99"), (3, "40.50")])
        quarantined_df = spark.read.parquet(f"{tmp_path}/cuarentena/recursos").select(
            "texto", "motivo"
        )
        assert_rows_equal(
            quarantined_df,
            zip(invalid_docs, ["longitud", "tipo", "longitud"], strict=True),
        )

    def test_multiline_records_load_intact_across_input_splits(
        self, spark, configure, tmp_path
    ):
        configure({"spark.sql.files.maxPartitionBytes": "500"})
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        texts = ["a\nb", "a\r\nb\r", '\n\n"\n', "plain", '",\n7,"']
        rows = [(2**63 - 1 - n, texts[n % 5]) for n in range(100)]
        (tmp_path / "inbox").mkdir()
        with (tmp_path / "inbox/tripulacion.csv").open("w", newline="") as file:
            # The record with a non-numeric ID is intentionally malformed.
            csv.writer(file).writerows(
                [("id", "text"), ("x", "cut\nhere"), *rows, rows[0]]
            )
        warehouse = Warehouse(spark, str(tmp_path))
        table = TABLES["tripulacion"]
        load_counts = warehouse.load_inbox(f"{tmp_path}/inbox", [table], day("04-25"))
        assert_rows_equal(load_counts, [("ms2.tripulacion", 100, 1, 1)])
        assert_rows_equal(warehouse.read(table.name), rows)
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/cuarentena/tripulacion").select(
                "texto", "motivo"
            ),
            [('x,"cut\nhere"', "tipo"), (f'{2**63 - 1},"a\nb"', "clave")],
        )

    def test_line_validation_partitions_by_outcome_and_is_idempotent(
        self, spark, tmp_path
    ):
        lines = delivered_file_lines(
            "tripulacion", "04-25", ["header", "1,a", "1,a", ""]
        )
        data_dir = write_tables(tmp_path / "data", archivo_linea=lines)
        for _ in range(2):
            quality.quarantine_bad_lines(spark, data_dir, str(tmp_path))
        for outcome, line_numbers in {"aceptada": [2, 3], "cuarentena": [4]}.items():
            partition = pq.read_table(tmp_path / f"lineas/destino={outcome}")
            assert sorted(partition["linea"].to_pylist()) == line_numbers


class TestCatalogAndViews:
    def test_registration_is_idempotent_and_creates_twelve_joinable_tables(
        self, spark, awkward_dir, tmp_path
    ):
        def register():
            return collect_rows(
                plans.register_lake_catalog(
                    spark, awkward_dir, str(tmp_path), database="twice"
                )
            )

        assert sorted(register()) == sorted(register())
        assert len(spark.catalog.listTables("twice")) == 12
        assert len(list((tmp_path / "typed/ms2/vuelo").iterdir())) == 4
        assert pq.read_table(tmp_path / "preview/vuelo").num_rows == 5
        cross_system_sql = """
            SELECT 1 FROM twice.ticket JOIN twice.asignacion USING (id_vuelo)
            JOIN twice.vuelo ON vuelo.id = id_vuelo
        """
        assert not spark.sql(cross_system_sql).isEmpty()

    def test_views_are_replaced_listed_and_match_the_report(
        self, spark, awkward_dir, tmp_path
    ):
        for _ in range(2):
            plans.publish_fee_revenue_view(
                spark, awkward_dir, str(tmp_path), database="published"
            )
            view_df = plans.publish_peak_hour_view(
                spark, awkward_dir, str(tmp_path), database="published"
            )
        assert_rows_equal(
            view_df, collect_rows(reports.peak_hour_delays_lake(spark, awkward_dir))
        )
        catalog = LakeCatalog(spark, "published", str(tmp_path))
        assert catalog.views() == [FEE_REVENUE_VIEW, PEAK_HOUR_VIEW]

        empty_data_dir = write_tables(tmp_path / "next")
        catalog.register(
            "vuelo", f"{empty_data_dir}/vuelo.parquet", TABLES["vuelo"].schema
        )
        assert all(catalog.table(name).isEmpty() for name in catalog.views())


class TestReportSuite:
    def test_saved_reports_preserve_row_order(
        self, spark, awkward_dir, sample_dir, tmp_path
    ):
        plans.run_report_suite(spark, sample_dir, str(tmp_path))
        summary = plans.run_report_suite(spark, awkward_dir, str(tmp_path))
        expected = []
        for name, control_column in CONTROL_COLUMNS.items():
            standalone_report = getattr(reports, name)(spark, awkward_dir).toArrow()
            assert collect_rows(pq.read_table(tmp_path / name)) == collect_rows(
                standalone_report
            )
            expected.append(
                (
                    name,
                    standalone_report.num_rows,
                    sum(standalone_report[control_column].to_pylist()),
                )
            )
        assert_rows_equal(summary, expected)

    def test_missing_column_or_failing_report_aborts_the_run(self, spark, tmp_path):
        with pytest.raises(ValueError, match="ticket lacks id_ticket"):
            build_reports(dict.fromkeys(REPORT_TABLES, spark.range(1)))
        failing_df = spark.range(1).select(
            raise_error("broken").cast("int").alias("vuelos")
        )
        with pytest.raises(PySparkException, match="broken"):
            save_reports(spark, {"delay_distribution": failing_df}, str(tmp_path))
