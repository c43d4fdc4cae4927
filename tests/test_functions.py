"""Test column expressions against Python's own arithmetic, date handling and parsers."""

import random
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length

from taxiway.functions import times
from taxiway.functions.numbers import rounded_ratio, zero_pad
from taxiway.operators.frames import create_small_df
from taxiway.schemas import RESOURCES, TABLES
from taxiway.transforms.deliveries import BadLineError, validate_lines, parse_valid_rows
from tests.awkward import BAD_TIMES
from tests.builders import utc_timestamp, delivered_file_lines, make_df
from tests.compare import collect_rows


def evaluate(spark, column, values, schema):
    return [
        value
        for (value,) in collect_rows(
            create_small_df(spark, values, schema).select(column)
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_accepts_only_valid_timestamps(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = [
        "2026-03-08T02:30:00Z",
        "2026-03-07 21:30:00-05:00",
        "2026-03-08T08:00:00+05:30",
    ]
    invalid = [
        None,
        "2026-03-08T02:30:60Z",
        "2026-3-8T02:30:00Z",
        "٢٠٢٦-03-08T02:30:00Z",
        *BAD_TIMES,
    ]
    parsed = evaluate(
        spark, times.parse_time("text"), zip(valid + invalid), "text string"
    )
    assert parsed == [utc_timestamp("03-08 02:30")] * len(valid) + [None] * len(invalid)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_datetime_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    timestamps = [
        utc_timestamp("03-08 02:30"),
        utc_timestamp("11-01 05:30"),
        utc_timestamp("03-02"),
        before_epoch,
    ]
    result_df = create_small_df(spark, zip(timestamps), "t timestamp").select(
        times.utc_date("t"),
        times.ceil_to_utc_date("t"),
        times.hour_of_day("t"),
        times.hour_of_day("t", "-05:00"),
        times.iso_text("t"),
        times.offset_text("t"),
    )
    assert collect_rows(result_df) == [
        (
            t.date(),
            (t + timedelta(days=1, microseconds=-1)).date(),
            t.hour,
            (t.hour - 5) % 24,
            t.isoformat().replace("+00:00", "Z"),
            t.isoformat(" "),
        )
        for t in timestamps
    ]


def test_ratios_round_half_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [
        (1005, 1000),
        (-1005, 1000),
        (1005, -1000),
        (-1, 1000),
        (10**18 // 200 - 1, 10**18),
    ]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([7, 8, 200, 1000])) for _ in range(500)
    ]
    expected = [
        float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n, d in pairs
    ]
    ratios = evaluate(
        spark, rounded_ratio("n", "d"), [*pairs, (1, 0)], "n bigint, d bigint"
    )
    assert ratios == [*expected, None]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, zero_pad("n", 4), [(7,), (12345,)], "n bigint") == [
        "0007",
        "12345",
    ]


def collect_reject_reasons(spark, table_spec, texts):
    lines_df = make_df(
        spark, "archivo_linea", delivered_file_lines(table_spec.name, "04-25", texts)
    )
    return dict(
        collect_rows(validate_lines(lines_df, table_spec).select("texto", "motivo"))
    )


def test_csv_lines_get_first_matching_reject_reason(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "E1,18.5,007,-3": None,
        '"a,""b""","9999.99","1","2"': None,
        '"",1,1,1': None,
        "😀" * 20 + ",1,1,1": None,
        "": "formato",
        "E1,1,1": "formato",
        "E1,1,1,1,": "formato",
        'E"1,1,1,1': "formato",
        '"E1" ,1,1,1': "formato",
        '"' + '""x' * 50_000 + ",1,1,1": "formato",
        ",x,1,1": "nulo",
        "E1,10000,1,1": "tipo",
        'E1,"",1,1': "tipo",
        "E1,1, 1,1": "tipo",
        "E" * 21 + ",1.234,1,1": "tipo",
        "E" * 21 + ",1,1,1": "longitud",
    }
    assert (
        collect_reject_reasons(spark, TABLES["equipaje"], ["header", *expected])
        == expected
    )


def test_json_line_must_be_single_object_matching_schema(spark):
    # The malformed lines are synthetic test data.
    prefix = '{"id":1,"nombre_tecnico_locacion":"","tipo":"radar"'
    expected = {
        prefix + "}": None,
        prefix + ',"otra":[{"id":"x"}],"manga":null}': None,
        prefix + ',"manga":{"longitud":1e1}}': None,
        prefix + ',"manga":{"longitud":123456.5}}': None,
        prefix + ',"x":1,"x":{"y":1,"y":2}}': None,
        prefix + ',"manga":{"longitud":NaN}}': "formato",
        prefix + ',"manga":{"longitud":"1.5"}}': "formato",
        prefix + ',"manga":{"clase_max":3}}': "formato",
        prefix + ',"radar":{"rango_alcance":2147483648}}': "formato",
        prefix + ',"radar":{"rango_alcance":1.5}}': "formato",
        prefix + ',"radar":[]}': "formato",
        prefix: "formato",
        prefix + "} {}": "formato",
        f"[{prefix}}}]": "formato",
        (prefix + "}").replace('"', "'"): "formato",
        "null": "formato",
        "": "formato",
        "{}": "nulo",
        prefix.replace('"id"', '"ID"') + "}": "nulo",
    }
    assert collect_reject_reasons(spark, RESOURCES, expected) == expected


def test_duplicate_json_key_uses_last_value_and_long_text_is_not_truncated(spark):
    def parse_line(text):
        lines_df = make_df(
            spark,
            "archivo_linea",
            delivered_file_lines(RESOURCES.name, "04-25", [text]),
        )
        validated_df = validate_lines(lines_df, RESOURCES)
        return collect_rows(
            validated_df.select("motivo", "id", length("nombre_tecnico_locacion"))
        )

    prefix = '{"id":"first","id":2,"tipo":"radar","nombre_tecnico_locacion":"'
    assert parse_line(prefix + "n" * 21_000_000 + '"}') == [(None, 2, 21_000_000)]
    with pytest.raises(PySparkException, match="limit of 128 MiB"):
        parse_line(prefix + "n" * 34_000_000)


def test_parse_valid_rows_supports_any_declared_table_and_strict_mode(spark):
    texts = [
        "header",
        "1,Q1,2026-03-01T06:00:00Z,,Programado,Nacional,AAA,BBB,P,01",
        "2,cut off",
    ]
    lines_df = make_df(
        spark, "archivo_linea", delivered_file_lines("vuelo", "04-25", texts)
    )
    parsed_df = parse_valid_rows(lines_df, TABLES["vuelo"]).select(
        "hora_programada", "hora_real", "ruc_aerolinea"
    )
    assert collect_rows(parsed_df) == [(utc_timestamp("03-01 06:00"), None, "01")]
    assert (
        parse_valid_rows(
            lines_df.filter(col("linea") < 3), TABLES["vuelo"], strict=True
        ).count()
        == 1
    )
    with pytest.raises(BadLineError, match="vuelo/a/04-25, line 3: formato"):
        parse_valid_rows(lines_df, TABLES["vuelo"], strict=True)
