"""Tests for file I/O, stored tables, the data lake, the catalog and the database connector."""

import csv
import json
import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from taxiway.operators.frames import create_small_df
from taxiway.plans.snapshots import read_flights_as_of
from taxiway.schemas import COLLECTIONS, INCIDENTS, TABLES
from taxiway.sources import folders, scratch, stored_table
from taxiway.sources.catalog import LakeCatalog, MissingTableError
from taxiway.sources.csv_files import LOSSLESS_STYLE, read_csv, write_csv
from taxiway.sources.dataset import read_table
from taxiway.sources.delivered_files import read_delivered_lines
from taxiway.sources.documents import DocumentStore, read_jsonl, write_jsonl
from taxiway.sources.folders import ForeignFilesError, write_output
from taxiway.sources.lake import LakeTable, OnEmpty
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.conform import cast_snapshot
from tests.builders import utc_timestamp, day, flight, make_df
from tests.compare import assert_rows_equal, collect_rows, count_scanned_rows


def read_raw_text(path: Path) -> str:
    return path.read_bytes().decode("utf-8")


class TestFiles:
    def test_csv_round_trip_preserves_arbitrary_text(self, spark, tmp_path):
        rng = random.Random(1)

        def random_text():
            return "".join(
                rng.choices(
                    "a ,\"\n\r\\\t#'é😀\u2028\ufeff\x00\x01", k=rng.randint(0, 4)
                )
            )

        rows = [
            (str(row_id), random_text(), rng.choice([None, random_text()]))
            for row_id in range(5000)
        ]
        text_df = create_small_df(spark, rows, "id string, a string, b string")
        assert write_csv(text_df, str(tmp_path), LOSSLESS_STYLE) == len(rows)
        assert_rows_equal(read_csv(spark, str(tmp_path)), rows)

    @pytest.mark.parametrize("name", COLLECTIONS)
    def test_jsonl_round_trip_preserves_documents(
        self, spark, awkward_dir, tmp_path, name
    ):
        documents_df = read_table(spark, awkward_dir, name)
        assert write_jsonl(documents_df, str(tmp_path)) == documents_df.count()
        assert_rows_equal(
            read_jsonl(spark, str(tmp_path), COLLECTIONS[name]),
            collect_rows(documents_df),
        )

    def test_malformed_jsonl_raises_with_file_name(self, spark, tmp_path):
        (tmp_path / "cut.jsonl").write_text('{"id":1}\n\n{"id":')
        with pytest.raises(
            PySparkException, match=r"unreadable document in .*cut\.jsonl"
        ):
            read_jsonl(spark, str(tmp_path), INCIDENTS).collect()

    def test_delivered_lines_are_numbered_across_file_splits(
        self, spark, configure, tmp_path
    ):
        configure({"spark.sql.files.maxPartitionBytes": "1000"})
        inbox = tmp_path / "in box"
        files = {
            "ms1/ticket/2026-04-26/lote 1+2.csv": ("ticket", day("04-26")),
            "ms2/vuelo.csv": ("vuelo", day("05-01")),
            "ms3/recursos/part-0.txt": ("recursos", day("05-01")),
        }
        lines = [f"línea {number}" if number % 50 else "" for number in range(1, 600)]
        for name in files:
            (inbox / name).parent.mkdir(parents=True)
            (inbox / name).write_text("\r\n".join(lines), encoding="utf-8")
        assert_rows_equal(
            read_delivered_lines(spark, str(inbox), day("05-01")),
            [
                (name, n, *files[name], line)
                for name in files
                for n, line in enumerate(lines, 1)
            ],
        )

    def test_overwrite_keeps_backup_and_failed_write_preserves_output(
        self, spark, tmp_path
    ):
        folder = str(tmp_path / "numbers")
        write_output(spark.range(2), folder)
        with pytest.raises(PySparkException):
            write_output(spark.range(1).select(raise_error("no").cast("int")), folder)
        assert spark.read.parquet(folder).count() == 2
        assert (
            write_output(spark.range(3), folder)
            == spark.read.parquet(folder).count()
            == 3
        )
        [backup_dir] = tmp_path.glob("_reruns/numbers-*/replaced")
        assert spark.read.parquet(str(backup_dir)).count() == 2

    def test_next_write_completes_interrupted_directory_swap(
        self, spark, tmp_path, monkeypatch
    ):
        def crash_before_final_rename(spark, source, target):
            if source.endswith("/new"):
                raise KeyboardInterrupt
            original_move(spark, source, target)

        folder = str(tmp_path / "numbers")
        original_move = folders.move
        write_output(spark.range(2), folder)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(folders, "move", crash_before_final_rename)
            write_output(spark.range(3), folder)
        with pytest.raises(PySparkException):
            write_output(spark.range(1).select(raise_error("no").cast("int")), folder)
        assert spark.read.parquet(folder).count() == 3

    def test_write_refuses_to_overwrite_non_spark_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(ForeignFilesError):
            write_output(spark.range(1), str(tmp_path))
        assert (tmp_path / "notes.txt").exists()


class TestScratch:
    def test_uses_checkpoint_dir_and_clears_only_own_files(
        self, spark, monkeypatch, tmp_path
    ):
        assert scratch.new_folder(spark, "x").startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
        monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
        (tmp_path / "another job").mkdir()
        assert scratch.materialize(spark.range(3)).count() == 3
        scratch.clear_scratch(spark)
        assert [path.name for path in tmp_path.iterdir()] == ["another job"]

    def test_cluster_requires_checkpoint_dir(self, spark, monkeypatch):
        monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        assert scratch.new_folder(spark, "x").startswith("file:")
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.new_folder(spark, "x")


class TestStoredTable:
    SCHEMA = "key int, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(spark, str(tmp_path / "table"), self.SCHEMA, ["key"])

    @pytest.fixture
    def rows(self, spark):
        return lambda *records: create_small_df(spark, records, self.SCHEMA)

    def test_upsert_replaces_or_deletes_all_rows_for_key(self, table, rows):
        assert_rows_equal(table.read(), [])
        table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
        before_df = table.read()
        table.upsert(rows((1, "e"), (4, "f")), retire=rows((1, None), (2, None)))
        table.append(rows((2, "g")))
        assert_rows_equal(table.read(), [(1, "e"), (2, "g"), (3, "d"), (4, "f")])
        assert before_df.count() == 4 and before_df.filter("key = 1").count() == 2

    def test_labeled_commit_is_idempotent_after_compaction(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "COMPACTION_INTERVAL", 2)
        table.upsert(rows((1, "a"), (2, "b")), "first")
        table.upsert(rows((1, "c")), "second")
        table.upsert(rows((1, "again")), "first")
        assert table.labels() == ["first", "second"]
        assert_rows_equal(table.read(), [(1, "c"), (2, "b")])
        assert all(".full." in path for path in table.read().inputFiles())

    def test_small_upsert_does_not_compact_large_table(
        self, spark, table, rows, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "COMPACTION_INTERVAL", 2)
        table.replace(
            spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value")
        )
        table.upsert(rows((1, "a")))
        assert len(list(Path(table.folder).glob("*.full.*"))) == 1
        assert table.read().count() == 5000

    def test_key_lookup_avoids_full_table_scan(self, spark, configure, table, rows):
        configure({"spark.sql.adaptive.enabled": "false"})
        unsorted_df = spark.range(2_000_000, numPartitions=2).selectExpr(
            "id * 7919 % 2000000 AS key"
        )
        table.replace(unsorted_df.withColumn("value", lit("old")))
        table.upsert(rows((5, "new"), (6, "new")))
        lookup_df = table.read(near=rows((5, None), (1_500_000, None), (None, None)))
        assert_rows_equal(lookup_df, [(5, "new"), (1_500_000, "old")])
        assert count_scanned_rows(lookup_df) < 100_000

    def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(self, table, rows):
        table.replace(rows((1, "a")))
        with pytest.raises(PySparkException):
            table.upsert(
                rows((1, "b")).repartition(2).withColumn("value", raise_error("no")),
                "x",
            )
        assert_rows_equal(table.read(), [(1, "a")])
        table.upsert(rows((1, "b")), "x")
        assert_rows_equal(table.read(), [(1, "b")])


class TestLake:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return LakeTable(spark, str(tmp_path), "ms2", "vuelo")

    @pytest.fixture
    def flights(self, spark):
        return lambda *flight_ids: make_df(
            spark, "vuelo", [flight(flight_id) for flight_id in flight_ids]
        )

    def test_rerun_overwrites_only_its_date_partition(self, table, flights):
        table.write(flights(1, 2), day("04-01"))
        table.write(flights(1, 2, 3), day("04-02"))
        table.write(flights(9), day("04-02"))
        assert collect_rows(table.inventory()) == [
            (day("04-01"), 2, False),
            (day("04-02"), 1, True),
        ]

    def test_empty_extracts(self, table, flights):
        assert table.write(flights(), day("04-01"), OnEmpty.SKIP) is None
        assert table.write(flights(), day("04-02"), OnEmpty.HEADER) == 0
        table.write(flights(1), day("04-03"))
        assert table.write(flights(), day("04-03"), OnEmpty.SKIP) is None
        assert collect_rows(table.inventory()) == [(day("04-02"), 0, True)]
        [header_only_file] = Path(table.folder(day("04-02"))).glob("*.csv")
        assert (
            read_raw_text(header_only_file) == ",".join(TABLES["vuelo"].columns) + "\n"
        )

    def test_as_of_reads_exactly_one_complete_snapshot(self, table, flights):
        table.write(flights(1, 2), day("04-01"))
        table.write(flights(), day("04-05"))
        table.write(flights(3), day("04-09"))
        Path(table.folder(day("04-03")), "_temporary").mkdir(parents=True)
        expected = {
            "03-31": [],
            "04-01": [1, 2],
            "04-04": [1, 2],
            "04-06": [],
            "12-31": [3],
        }
        for as_of, flight_ids in expected.items():
            assert_rows_equal(
                read_flights_as_of(table, day(as_of)).select("id"), zip(flight_ids)
            )

    def test_reads_single_uploaded_file_with_column_aliases(self, table, flights):
        folder = Path(table.folder(day("04-01")))
        folder.mkdir(parents=True)
        (folder / "vuelo.csv").write_bytes(
            b"aerolinea_ruc,id,numero,hora_programada,hora_real,estado,tipo,origen,destino,"
            b"placa_aeronave\r\n01,1,QQ0001,2026-03-02 10:00:00+00:00,,Aterrizado,Internacional,"
            b"AAA,BBB,P-1\r\n"
        )
        typed_df = cast_snapshot(
            table.read(table.date_as_of(day("04-02"))), TABLES["vuelo"]
        )
        assert_rows_equal(typed_df, collect_rows(flights(1)))

    def test_cast_raises_on_malformed_value(self, spark):
        raw_df = create_small_df(
            spark, [("1", "uno")], "id_vuelo string, id_recurso string"
        )
        with pytest.raises(
            PySparkException, match="asignacion.id_recurso is not a bigint: uno"
        ):
            cast_snapshot(raw_df, TABLES["asignacion"]).collect()


class TestCatalog:
    def test_reregistering_table_preserves_data_files(self, spark, tmp_path):
        catalog = LakeCatalog(spark, "redefined", str(tmp_path))
        versions = [
            spark.range(2),
            spark.range(3),
            spark.range(4).withColumn("extra", lit(1)),
        ]
        for version, df in enumerate(versions):
            write_output(df, f"{tmp_path}/it's {version}")
            catalog.register("numbers", f"{tmp_path}/it's {version}", df.schema)
            assert_rows_equal(catalog.table("numbers"), collect_rows(df))
        assert spark.read.parquet(f"{tmp_path}/it's *").count() == 9

    def test_rejects_missing_tables_managed_tables_and_invalid_identifiers(
        self, spark, tmp_path
    ):
        catalog = LakeCatalog(spark, "guarded", str(tmp_path))
        spark.range(2).write.saveAsTable("guarded.managed")
        with pytest.raises(MissingTableError, match="absent"):
            catalog.smoke_test(["managed", "absent"])
        with pytest.raises(ValueError, match="not an external table"):
            catalog.register("managed", str(tmp_path), TABLES["vuelo"].schema)
        with pytest.raises(ValueError, match="not a plain SQL name"):
            catalog.table("a; b")


class TestServerDialects:
    """Check the requests built for database servers without connecting to one."""

    FIELDS = [TABLES["incidencia"].fields[position] for position in (0, 1, 2, 5)]

    def test_mongodb(self):
        mock_spark, mock_df = Mock(), Mock()
        store = DocumentStore(mock_spark, "mongodb://host/airport")
        store.read(INCIDENTS)
        store.load(mock_df, INCIDENTS, replace=True)
        options = {
            "connection.uri": "mongodb://host/airport",
            "collection": "incidencias",
        }
        base_call = call.format("mongodb").options(**options)
        assert (
            mock_spark.read.mock_calls
            == base_call.schema(INCIDENTS.schema).load().call_list()
        )
        assert (
            mock_df.write.mock_calls == base_call.mode("overwrite").save().call_list()
        )
