"""Test that approximate columns stay within their error bounds and all other columns are exact."""

import math
import statistics

import pyarrow.parquet as pq
import pytest

from taxiway import analytics, plans, quality, reports
from taxiway.crosscheck import expand_sql
from tests.compare import run_duckdb, collect_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_sql_rows(result_df, data_dir, key_length, sql):
    """Match job rows to SQL rows by key and return pairs of their non-key values."""
    actual, expected = (
        {row[:key_length]: row[key_length:] for row in collect_rows(rows)}
        for rows in (result_df, run_duckdb(data_dir, expand_sql(sql)))
    )
    assert actual and actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in actual]


def assert_percentiles_close(estimates, fractions, values):
    sorted_values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, fraction in zip(estimates, fractions, strict=True):
        min_rank = max(math.floor((fraction - 0.005) * count), 1)
        max_rank = min(math.ceil((fraction + 0.005) * count) + 1, count)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_count_close(estimate, true_count):
    assert abs(estimate - true_count) <= max(0.05 * true_count, 2)
    assert (estimate == 0) == (true_count == 0)


def approx_rounded(value):
    return pytest.approx(value, abs=0.005001)


def test_lake_delay_distribution(spark, data_dir):
    sql = """-- uses: snapshots
        SELECT coalesce(band, 'Todo el periodo'), list(minutes) FROM (
            SELECT ['Madrugada (0-6)', 'Manana (6-12)', 'Tarde (12-18)', 'Noche (18-24)']
                    [hour(hora_programada AT TIME ZONE 'UTC') // 6 + 1] AS band,
                trunc((epoch(hora_real) - epoch(hora_programada)) / 60) AS minutes
            FROM snapshots WHERE newest AND tipo = 'Internacional' AND minutes IS NOT NULL
                AND estado IN ('Retrasado', 'Despegado', 'Aterrizado')
        ) GROUP BY ROLLUP (band)
    """
    result_df = reports.delay_distribution_lake(spark, data_dir).drop("grupo")
    for (count, mean, stddev, *percentiles), (delays,) in pair_with_sql_rows(
        result_df, data_dir, 1, sql
    ):
        assert (count, mean) == (len(delays), approx_rounded(statistics.mean(delays)))
        assert stddev == (
            approx_rounded(statistics.stdev(delays)) if count > 1 else None
        )
        assert_percentiles_close(percentiles, [0.5, 0.9, 0.99], delays)


def test_peak_hour_view(spark, data_dir):
    sql = """-- uses: snapshots
        SELECT CASE hour(hora_programada AT TIME ZONE 'UTC') // 3
                WHEN 2 THEN 'HORA PUNTA (06-09h)' WHEN 6 THEN 'HORA PUNTA (18-21h)' ELSE 'NO PUNTA'
            END, tipo, count(*), count(*) FILTER (estado = 'Retrasado' OR minutes > 15),
            list(minutes) FILTER (minutes IS NOT NULL)
        FROM (SELECT *, trunc((epoch(hora_real) - epoch(hora_programada)) / 60) AS minutes
              FROM snapshots WHERE newest AND estado != 'Cancelado' AND hora_programada IS NOT NULL)
        GROUP BY 1, 2
    """
    result_df = plans.publish_peak_hour_view(spark, data_dir)
    for (*counts, delayed_pct, mean, p90), (
        flight_count,
        delayed_count,
        delays,
    ) in pair_with_sql_rows(result_df, data_dir, 2, sql):
        assert (counts, delayed_pct) == (
            [flight_count, delayed_count],
            approx_rounded(100 * delayed_count / flight_count),
        )
        if delays:
            assert mean == approx_rounded(statistics.mean(delays))
            assert_percentiles_close([p90], [0.9], delays)
        else:
            assert mean is None and p90 is None


def test_checkin_lead_percentiles(spark, data_dir):
    sql = """-- uses: active
        SELECT tipo, hour(clock), list((epoch_us(hora_programada) - epoch_us(fecha_hora)) / 6e7)
        FROM checkin JOIN ticket USING (id_ticket) JOIN active USING (id_vuelo) GROUP BY 1, 2
    """
    result_df = analytics.approx_checkin_lead_percentiles(spark, data_dir)
    for (count, in_window_count, *percentiles), (lead_times,) in pair_with_sql_rows(
        result_df, data_dir, 2, sql
    ):
        assert (count, in_window_count) == (
            len(lead_times),
            sum(60 <= minutes <= 240 for minutes in lead_times),
        )
        assert_percentiles_close(percentiles, [0.1, 0.5, 0.9, 0.99], lead_times)


def test_distinct_travellers(spark, data_dir):
    sql = """-- uses: active
        SELECT 2 - bit_count(grouping(airline, week)), coalesce(airline, '*'), coalesce(week, '*'),
            count(*), count(DISTINCT id_persona)
        FROM (
            SELECT ruc_aerolinea AS airline, date_trunc('week', clock)::DATE::TEXT AS week,
                id_persona
            FROM ticket JOIN active USING (id_vuelo)
            WHERE estado_boarding IN ('Check-in', 'Embarcado')
        ) GROUP BY ROLLUP (airline, week)
    """
    result_df = analytics.approx_distinct_travellers(spark, data_dir)
    for (tickets, approx_travellers), (
        expected_tickets,
        exact_travellers,
    ) in pair_with_sql_rows(result_df, data_dir, 3, sql):
        assert tickets == expected_tickets
        assert_count_close(approx_travellers, exact_travellers)


def test_snapshot_profile(spark, data_dir):
    snapshots = pq.read_table(f"{data_dir}/vuelo_lake.parquet").to_pydict()
    snapshot_dates = snapshots.pop("fecha_snapshot")
    profile = collect_rows(quality.approx_snapshot_profile(spark, data_dir))
    assert (
        len(profile)
        == len({row[:2] for row in profile})
        == len(set(snapshot_dates)) * len(snapshots)
    )
    for (
        snapshot_date,
        column,
        row_count,
        null_count,
        empty_count,
        distinct_count,
    ) in profile:
        values = [
            value
            for row_date, value in zip(snapshot_dates, snapshots[column], strict=True)
            if row_date == snapshot_date
        ]
        assert (row_count, null_count, empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert_count_close(distinct_count, len(set(values) - {None, ""}))
