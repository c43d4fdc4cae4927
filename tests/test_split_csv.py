"""Tests for reading large quoted CSV files in parallel, from lake uploads and inbox deliveries."""

import csv
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, spark_partition_id

from taxiway.plans.uploads import convert_uploads
from taxiway.plans.warehouse import Warehouse
from taxiway.schemas import TABLES
from taxiway.sources import csv_records
from taxiway.sources.csv_records import MalformedFileError, read_split_csv
from taxiway.sources.lake import LakeTable, ReconciliationError, Zone
from tests.builders import utc_timestamp, day
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def tiny_splits(configure, monkeypatch):
    """Shrink input splits to a few records and blocks to a few lines."""
    configure({"spark.sql.files.maxPartitionBytes": "997"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 7)
    monkeypatch.setattr(csv_records, "MAX_MALFORMED_BYTES", 200)


def write_landing_file(
    lake_root: Path, system: str, table: str, upload_date: str, text: str
) -> Path:
    path = lake_root / "raw" / system / table / str(day(upload_date)) / f"{table}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


@pytest.mark.parametrize(
    ("alphabet", "line_end"),
    [('a ,"\n\r\\é😀', "\r\n"), ('",\n', "\n"), ('a ,"\\é😀', "\r\n")],
    ids=["any text", "only syntax", "single lines"],
)
def test_reads_each_record_once_across_split_boundaries(
    spark, tmp_path, tiny_splits, alphabet, line_end
):
    def random_text():
        return "".join(rng.choices(alphabet, k=rng.choice([0, 2, 5, 60]))) or None

    rng = random.Random(alphabet)
    header = ("id", "a.b", "c")
    rows = [(str(row_id), random_text(), random_text()) for row_id in range(250)] + [
        header,
        header,
    ]
    with write_landing_file(tmp_path, "ms3", "notas", "04-25", "").open(
        "w", newline=""
    ) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    df = LakeTable(spark, str(tmp_path), "ms3", "notas").read(day("04-25"))
    actual = df.withColumn("task", spark_partition_id()).toArrow()
    assert tuple(df.columns) == header and len(actual["task"].unique()) > 4
    assert_rows_equal(actual.drop_columns("task"), rows)


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("a,b", []),
        ('\ufeff"a",b\n1,""\n\n,2', [("1", ""), (None, "2")]),
        ("a\r\n\r\nx\r\n", [(None,), ("x",)]),
    ],
    ids=["header only", "mark and blank line", "one column"],
)
def test_reads_small_edge_case_files(spark, tmp_path, text, rows):
    parsed = read_split_csv(
        spark, str(write_landing_file(tmp_path, "ms1", "t", "04-25", text))
    )
    assert parsed.rows.columns[0] == "a" and parsed.records == len(rows)
    assert_rows_equal(parsed.rows, rows)


class TestConversion:
    def typed(self, spark, root, system, table_name):
        return LakeTable(spark, str(root), system, table_name, Zone.TYPED)

    def test_casts_columns_by_name_and_is_idempotent(self, spark, tmp_path):
        checkins_csv = (
            "con_equipaje,nota,id_ticket,fecha_hora\r\n"
            '1," a,""b""\r\n",7,1970-01-01T00:00:01.5Z\r\nFalse,"",8,1970-01-01 00:00:02\r\n'
        )
        flights_csv = "id,numero,hora_real\r\n1,007,2026-04-25 01:00:00-05:00\r\n1,,25/04/2026\r\n"
        lake_root = tmp_path / "lake"
        output_root = tmp_path / "typed"
        path = write_landing_file(lake_root, "ms1", "checkin", "04-25", checkins_csv)
        write_landing_file(lake_root, "ms2", "vuelo", "04-24", flights_csv)
        write_landing_file(lake_root, "ms2", "vuelo", "04-25", "id\r\n")
        for _ in range(2):
            control_totals_df = convert_uploads(spark, str(lake_root), str(output_root))
        actual_time_micros = int(utc_timestamp("04-25 06:00").timestamp()) * 10**6
        assert_rows_equal(
            control_totals_df.withColumn("suma", col("suma").cast("long")),
            [
                ("checkin", day("04-25"), "con_equipaje", 2, 0, 1),
                ("checkin", day("04-25"), "nota", 2, 1, 8),
                ("checkin", day("04-25"), "id_ticket", 2, 0, 15),
                ("checkin", day("04-25"), "fecha_hora", 2, 0, 3_500_000),
                ("vuelo", day("04-24"), "id", 2, 0, 2),
                ("vuelo", day("04-24"), "numero", 2, 1, 3),
                ("vuelo", day("04-24"), "hora_real", 2, 1, actual_time_micros),
                ("vuelo", day("04-25"), "id", 0, 0, 0),
            ],
        )
        stored_df = self.typed(spark, output_root, "ms1", "checkin").read(day("04-25"))
        assert_rows_equal(
            stored_df.drop("fecha_hora"), [(True, ' a,"b"\r\n', 7), (False, None, 8)]
        )
        assert (
            path.read_bytes() == checkins_csv.encode()
            and len(list(lake_root.rglob("*.*"))) == 3
        )

    @pytest.mark.parametrize(
        ("text", "rows"),
        [
            ("id,nombre", []),
            (
                "\ufeffid,nombre\r\n1,é\r\n1,é\r\n\r\n,\r\n",
                [(1, "é"), (1, "é"), (None, None)],
            ),
            (
                'id,nombre\n1,a\n2,b\n3,c\n4,"d,"',
                [(1, "a"), (2, "b"), (3, "c"), (4, "d,")],
            ),
            ('id,nombre\n1,"a\nb"\n,\n', [(1, "a\nb"), (None, None)]),
        ],
        ids=["no rows", "copies and nulls", "late quotes", "early line break"],
    )
    def test_scans_file_once(
        self, spark, tmp_path, monkeypatch, count_reads, text, rows
    ):
        write_landing_file(tmp_path, "ms2", "empleado", "04-25", text)
        monkeypatch.setattr(csv_records, "MAX_HEADER_BYTES", 20)
        lines_scanned = count_reads(DataFrameReader, "text")
        convert_uploads(spark, str(tmp_path), str(tmp_path))
        assert_rows_equal(
            self.typed(spark, tmp_path, "ms2", "empleado").read(day("04-25")), rows
        )
        assert lines_scanned.value == len(text.splitlines())

    def test_handles_multiline_field_and_unclosed_quote_late_in_file(
        self, spark, tmp_path
    ):
        rows = [(row_id, "Prueba") for row_id in range(10_000)]
        unquoted_csv = "id,nombre\n" + "".join(
            f"{row_id},{name}\n" for row_id, name in rows
        )
        assert len(unquoted_csv) > csv_records.MAX_HEADER_BYTES
        write_landing_file(
            tmp_path, "ms2", "empleado", "04-25", unquoted_csv + '1,"a\n2,b\nc,d\n"\n'
        )
        convert_uploads(spark, str(tmp_path), str(tmp_path))
        # This file is intentionally malformed.
        path = write_landing_file(
            tmp_path, "ms2", "empleado", "04-25", unquoted_csv + '1,"a\n2,b\n'
        )
        with pytest.raises(MalformedFileError, match=f"{path}, line 10002"):
            convert_uploads(spark, str(tmp_path), str(tmp_path))
        stored_df = self.typed(spark, tmp_path, "ms2", "empleado").read(day("04-25"))
        assert_rows_equal(stored_df, [*rows, (1, "a\n2,b\nc,d\n")])

    # These files are intentionally malformed.
    @pytest.mark.parametrize(
        "text",
        [
            'id,nombre\n1,a\n2,"never closed\n3,c\n',
            'id,nombre\n1,a"b\n2,c"\n',
            'id,nombre\n1,"a"b\n',
            "id,nombre\n1,a,b\n",
            "id,nombre\nuno,a\n",
            '"id,nombre\n1,a\n',
            "",
        ],
    )
    def test_malformed_file_raises_with_path_and_publishes_no_partition(
        self, spark, tmp_path, text
    ):
        path = write_landing_file(
            tmp_path, "ms1", "categoria_migratoria", "04-25", text
        )
        with pytest.raises((MalformedFileError, PySparkException), match=str(path)):
            convert_uploads(spark, str(tmp_path), str(tmp_path))
        assert not self.typed(spark, tmp_path, "ms1", "categoria_migratoria").dates()

    def test_raises_when_lake_has_no_uploads(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="no uploaded file"):
            convert_uploads(spark, str(tmp_path), str(tmp_path))

    def test_row_count_mismatch_preserves_existing_partition(
        self, spark, tmp_path, lose_rows
    ):
        write_landing_file(
            tmp_path,
            "ms1",
            "ticket",
            "04-25",
            "precio,fecha_emision\n-1.5,1999-12-31\n",
        )
        convert_uploads(spark, str(tmp_path), str(tmp_path))
        write_landing_file(
            tmp_path, "ms1", "ticket", "04-25", "precio,fecha_emision\n2,\n3,\n"
        )
        lose_rows()
        with pytest.raises(ReconciliationError, match="2 rows read but 1 written"):
            convert_uploads(spark, str(tmp_path), str(tmp_path))
        stored_df = self.typed(spark, tmp_path, "ms1", "ticket").read(day("04-25"))
        assert_rows_equal(stored_df, [(Decimal("-1.50"), date(1999, 12, 31))])


def test_quarantines_text_after_unbalanced_quote_in_ordered_chunks(
    spark, tmp_path, tiny_splits
):
    # Each file is intentionally malformed. The first file's last chunk would be valid on its own.
    valid_lines = [f"{row_id},L{row_id}\r\n" for row_id in range(1, 350)]
    files = {
        "unclosed": ["id,text\r\n", *valid_lines[:9], '10,"L10\r\n', *valid_lines[10:]],
        "header": ['id,"text\r\n', *valid_lines],
        "two": [
            "id,text\r\n",
            '400,a"b\r\n',
            *valid_lines,
            '401,a"b\r\n',
            "402,after\r\n",
        ],
        "short": [
            "id,text\r\n",
            *["403,copy\r\n"] * 4,
            '404,"cut\r\n',
            "405,short\r\n",
        ],
    }
    (tmp_path / "inbox/tripulacion").mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / f"inbox/tripulacion/part-{name}").write_bytes(
            "".join(lines).encode()
        )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_inbox(f"{tmp_path}/inbox", [TABLES["tripulacion"]], day("04-25"))
    assert_rows_equal(
        warehouse.read("tripulacion").select("id_empleado"),
        zip([*range(1, 10), 402, 403]),
    )

    quarantined_df = spark.read.parquet(f"{tmp_path}/cuarentena/tripulacion").filter(
        "motivo = 'formato'"
    )
    chunks = {name: [] for name in files}
    for file, _, text in sorted(
        collect_rows(quarantined_df.select("archivo", "linea", "texto"))
    ):
        chunks[file.rpartition("-")[2]].append(text)
    assert "\n".join(chunks["unclosed"]) + "\n" == "".join(files["unclosed"][10:])
    assert "\n".join(chunks["header"]) + "\n" == "".join(files["header"])
    assert "\n".join(chunks["two"]) + "\r\n" == "".join(files["two"][1:-1])
    assert chunks["short"] == ['404,"cut\r\n405,short\r']
    assert chunks["unclosed"][-1] == "349,L349\r"
    assert max(len(text) for texts in chunks.values() for text in texts) < 100
