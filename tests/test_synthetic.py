"""Tests that synthetic data is valid, consistent across systems, and deterministic."""

import pytest
from pyspark.sql.functions import col, explode

from taxiway.operators.frames import create_small_df, union_all
from taxiway.quality.audits import audit_boarding, audit_rosters
from taxiway.quality.integrity import (
    DECLARED_RELATIONSHIPS,
    count_constraint_violations,
    count_orphans,
    find_unexpected_labels,
)
from taxiway.reports.delays import delay_distribution_report, peak_hour_report
from taxiway.reports.fees import FEE_TABLES, fee_revenue_report
from taxiway.reports.fuel import incident_rate_report
from taxiway.schemas import COLLECTIONS, TABLES
from taxiway.session import map_concurrently
from taxiway.sources.scratch import materialize
from taxiway.synthetic import people, tickets
from taxiway.synthetic.airport import generate_airport
from taxiway.synthetic.draws import Season
from taxiway.transforms.documents import flatten_collections
from tests.builders import make_df, ticket
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def airport(spark):
    tables = generate_airport(spark, Season())
    tables = dict(
        zip(tables, map_concurrently(spark, materialize, tables.values()), strict=True)
    )
    return tables | flatten_collections({name: tables[name] for name in COLLECTIONS})


def evaluate_metric(df, expression):
    return float(df.selectExpr(expression).first()[0])


def test_all_tables_satisfy_constraints(airport):
    assert len(TABLES) == 19
    assert_rows_equal(
        union_all(
            count_constraint_violations(airport[name], table)
            for name, table in TABLES.items()
        ),
        [],
    )
    assert_rows_equal(find_unexpected_labels(airport), [])


def test_all_relationships_have_referential_integrity(airport):
    orphan_counts = count_orphans(airport, DECLARED_RELATIONSHIPS).collect()
    assert len(orphan_counts) == 20
    assert all(row.referencias > 0 and row.huerfanas == 0 for row in orphan_counts)


def test_audits_report_no_violations(airport):
    assert_rows_equal(
        audit_boarding(*map(airport.get, ["ticket", "checkin", "vuelo"])), []
    )
    crew_tables = ["vuelo", "opera_tripulacion", "tripulacion", "empleado"]
    assert_rows_equal(audit_rosters(*map(airport.get, crew_tables)), [])


@pytest.mark.parametrize(
    ("table", "expression", "expected", "tolerance"),
    [
        ("pasajero", "count(DISTINCT tipo_documento, numero_documento)", 60_000, 0),
        (
            "pasajero",
            r"avg(int(numero_documento RLIKE '^[A-Z]{2}[0-9]{7}$'))",
            0.25,
            0.01,
        ),
        ("tripulacion", "count(DISTINCT num_licencia)", 3_000, 0),
        ("vuelo", "count(DISTINCT num_vuelo)", 25_000, 0),
        ("vuelo", "avg(int(ruc_aerolinea = '20100000006'))", 3 / 28, 0.01),
        ("vuelo", "count_if((origen = 'HUB') = (destino = 'HUB'))", 0, 0),
        ("opera_tripulacion", "count(*) / 25000", 4.5, 0.05),
        ("ticket", "avg(precio)", (50 + 250 + 800) / 3, 4),
        ("checkin", "count(*) / 25000", 0.67, 0.015),
        ("equipaje", "avg(peso)", 18, 0.2),
        ("equipaje", "max(peso) - min(peso)", 32 - 5, 0),
        ("recursos", "count(manga)", 350, 0),
        ("incidencias", "avg(int(fecha_cierre IS NULL))", 0.3, 0.01),
        ("incidencias", "avg(size(afecta_recursos))", 2, 0.02),
        ("asignaciones", "count(*)", 40_000, 300),
    ],
)
def test_distributions(airport, table, expression, expected, tolerance):
    assert evaluate_metric(airport[table], expression) == pytest.approx(
        expected, abs=tolerance
    )


def test_resource_types_match_incidents_and_every_flight_has_a_jet_bridge(airport):
    resource_types_df = airport["recurso"].select(col("id").alias("id_recurso"), "tipo")
    affected_df = airport["incidencias"].withColumn(
        "id_recurso", explode("afecta_recursos.recurso_id")
    )
    type_pairs = set(
        collect_rows(
            affected_df.join(resource_types_df, "id_recurso")
            .select("tipo_incidencia", "tipo")
            .distinct()
        )
    )
    assert len(type_pairs) == 10
    assert not type_pairs & {("Falla_Radar", "manga"), ("Manga_Inoperativa", "radar")}
    bridge_assignments_df = (
        airport["asignacion"]
        .join(resource_types_df, "id_recurso")
        .filter("tipo = 'manga'")
    )
    assert evaluate_metric(bridge_assignments_df, "count(DISTINCT id_vuelo)") == 25_000


def test_reports_reflect_injected_patterns(airport):
    flights_df = airport["vuelo"]
    airlines_df = airport["aerolinea"]
    overall, *breakdown_rows = delay_distribution_report(
        flights_df, airlines_df
    ).collect()
    assert len(breakdown_rows) == 4 + 24
    assert overall[3:] == pytest.approx((28.2, 28.3, 20, 78, 116), abs=2.5)

    fuel_rows = incident_rate_report(
        flights_df, airlines_df, airport["incidencias"]
    ).collect()
    assert [row.pct_vuelos_afectados for row in fuel_rows] == pytest.approx(
        [89, 89] + [0] * 22, abs=2
    )

    fee_rows = fee_revenue_report(*map(airport.get, FEE_TABLES)).collect()
    assert [row.share_pct for row in fee_rows] == pytest.approx(
        [61.6, 34.3, 4.1], abs=1.5
    )

    peak_rows = peak_hour_report(flights_df).collect()
    assert [row.pct_retrasados for row in peak_rows] == pytest.approx(
        [38.7] * 6, abs=2.5
    )
    assert sum(row.vuelos for row in peak_rows[:4]) / 23_750 == pytest.approx(
        0.66, abs=0.015
    )


def test_output_depends_on_seed_but_not_on_partitioning(spark, request):
    def generate_rows(seed):
        tables = generate_airport(spark, Season(seed), scale=0.01)
        return [
            collect_rows(tables[name].orderBy(1))
            for name in ("vuelo", "ticket", "incidencias")
        ]

    expected = generate_rows(1)
    assert all(
        left != right for left, right in zip(expected, generate_rows(2), strict=True)
    )
    request.getfixturevalue("as_if_large")
    assert generate_rows(1) == expected


def test_document_numbers_and_bag_tags_are_unique_for_extreme_ids(spark):
    ids = [start + n for start in (-(2**63), -10, 10**8, 2**63 - 20) for n in range(20)]
    passengers_df = people.generate_passengers(
        create_small_df(spark, zip(ids), "id bigint"), Season()
    )
    bag_tags_df = tickets.generate_bags(
        make_df(spark, "ticket", list(map(ticket, ids))), Season()
    ).select("id")
    assert passengers_df.drop("id_persona", "id_categoria").distinct().count() == len(
        ids
    )
    assert bag_tags_df.distinct().count() == bag_tags_df.count() > 0
