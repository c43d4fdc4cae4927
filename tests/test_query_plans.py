"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from taxiway import analytics, incremental, quality, reports, transforms
from taxiway.sources.dataset import PERIOD_START, RUN_DATE, read_tables
from taxiway.sources.delivered_files import read_delivered_lines
from tests.builders import incident, resource, write_tables
from tests.compare import get_final_plan, collect_rows


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", reports.__all__)
def test_reports_avoid_python_udfs_cross_joins_and_broadcasts(spark, awkward_dir, name):
    plan = get_final_plan(getattr(reports, name)(spark, awkward_dir))
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_final_plan(reports.fee_revenue_by_category(spark, awkward_dir))
    assert "In(estado_boarding, [Check-in,Embarcado])" in plan
    assert (
        "ReadSchema: struct<estado_boarding:string,id_vuelo:bigint,id_persona:bigint>"
        in plan
    )
    assert "ReadSchema: struct<id:bigint,estado:string>" in plan


@pytest.mark.parametrize("job", [reports.peak_hour_delays, reports.delay_distribution])
def test_exact_percentiles_scan_flights_once(spark, awkward_dir, job):
    assert get_final_plan(job(spark, awkward_dir)).count("vuelo.parquet") == 1


def test_lake_reports_scan_only_latest_snapshot(spark, awkward_dir):
    plan = get_final_plan(reports.delay_distribution_lake(spark, awkward_dir))
    assert "EqualTo(fecha_snapshot,2026-04-21)" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.resource_failure_ranking,
        reports.resource_failure_ranking_lake,
        reports.fuel_incident_rate,
        analytics.open_incident_backlog,
    ],
)
def test_unused_description_column_is_pruned(spark, awkward_dir, job):
    assert "descripcion" not in get_final_plan(job(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        (transforms.csv_typed_load, "regexp_extract_all"),
        (quality.baggage_reconciliation, "regexp_extract_all"),
        (transforms.document_scan, "from_json"),
    ],
)
def test_each_line_is_parsed_once(spark, awkward_dir, job, parser):
    assert get_final_plan(job(spark, awkward_dir)).count(parser) == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [reports.resource_failure_ranking, reports.resource_failure_ranking_lake]
)
def test_rankings_push_down_date_filter_and_avoid_grouping_all_links(
    spark, awkward_dir, job
):
    plan = get_final_plan(job(spark, awkward_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fecha_reporte,2026-04-17\)", plan
    )
    assert not re.search(r"keys=\[id_incidencia#\w+, id_recurso#\w+\]", plan)


def test_date_pushdown_keeps_incidents_with_extreme_utc_offsets(spark, tmp_path):
    in_window = ["2026-04-17T06:00:01-18:00", "2026-04-25 18:00:00+18:00"]
    out_of_window = ["2026-04-17T06:00:00-18:00", "2026-04-18 18:00:00+18:00"]
    documents = [
        incident(incident_id, resources=[1], fecha_reporte=reported_at)
        for incident_id, reported_at in enumerate(in_window + out_of_window)
    ]
    data_dir = write_tables(tmp_path, incidencias=documents, recursos=[resource(1)])
    tables = read_tables(spark, data_dir, "incidencias", "recursos")
    daily_df = incremental.rankings.compute_daily_rankings(*tables, RUN_DATE, RUN_DATE)
    assert "LessThan(fecha_reporte,2026-04-27)" in get_final_plan(daily_df)
    for ranking_df in (daily_df, reports.resource_failure_ranking(spark, data_dir)):
        assert collect_rows(ranking_df.select("incidencias_total")) == [(2,)]


def test_inbox_table_filter_is_pushed_down_without_shuffle(spark, tmp_path):
    (tmp_path / "ticket.csv").write_text("header\n")
    plan = get_final_plan(
        read_delivered_lines(spark, str(tmp_path), RUN_DATE).where("tabla = 'ticket'")
    )
    assert "EqualTo(tabla,ticket)" in plan and "Exchange" not in plan


def test_daily_top_ten_limit_is_applied_before_shuffle(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "incidencias", "recursos")
    plan = get_final_plan(
        incremental.rankings.compute_daily_rankings(*tables, PERIOD_START, RUN_DATE)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)
