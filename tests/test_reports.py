"""Tests for the five reports on one day of flights, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from taxiway.functions.flights import Mode
from taxiway.reports.delays import delay_distribution_report, peak_hour_report
from taxiway.reports.fees import fee_revenue_report
from taxiway.reports.fuel import incident_rate_report
from taxiway.reports.resources import rank_failing_resources
from taxiway.schemas import FLIGHT_ALIASES
from taxiway.transforms.documents import flight_links, incident_rows, resource_links
from tests.builders import (
    utc_timestamp,
    category,
    flight,
    make_df,
    incident,
    passenger,
    resource,
    ticket,
)
from tests.compare import collect_rows

FUEL_SHORTAGE_INCIDENT = {"tipo_incidencia": "Falta_Combustible"}


@pytest.fixture
def flights(spark):
    rows = [
        flight(1, "09-10 06:00", "09-10 06:15:00"),
        flight(2, "09-10 08:59", "09-10 09:14:30", estado="Despegado"),
        flight(3, "09-10 09:00", estado="Retrasado"),
        flight(
            4, "09-10 18:00", "09-10 19:00:00", estado="Retrasado", ruc_aerolinea="02"
        ),
        flight(5, "09-10 21:00", "09-10 20:55:00", tipo="Nacional", ruc_aerolinea="02"),
        flight(6, "09-10 07:00", estado="Cancelado", tipo="Nacional"),
        flight(
            7, "09-10 20:59", estado="Programado", tipo="Nacional", ruc_aerolinea="02"
        ),
    ]
    return make_df(spark, "vuelo", rows)


@pytest.fixture
def airlines(spark):
    names = {"01": "Alfa", "02": "Beta", "03": "Gamma"}
    rows = [{"ruc": ruc, "nombre": name, "alianza": "-"} for ruc, name in names.items()]
    return make_df(spark, "aerolinea", rows)


@pytest.fixture
def incidents(spark):
    rows = [
        incident(
            1,
            "09-10",
            "09-10 02:00",
            [1, 2],
            [1, 2],
            gravedad="Critica",
            **FUEL_SHORTAGE_INCIDENT
        ),
        incident(
            2, "09-11", None, [1], [2, 99], gravedad="Alta", **FUEL_SHORTAGE_INCIDENT
        ),
        incident(3, "09-05", "09-05 01:00", [2], [4]),
        incident(4, "09-20", None, [2], gravedad="Moderada"),
    ]
    return make_df(spark, "incidencias", rows + rows[:1])


@pytest.fixture
def resources(spark):
    return make_df(
        spark, "recursos", [resource(1), resource(1), resource(2, "radar"), resource(3)]
    )


def test_ranking_excludes_cutoff_and_includes_future_incidents(incidents, resources):
    expected = [
        (1, "manga", "Sitio 1", 2, 7, 1, 1, 50.0, 120.0),
        (2, "radar", "Sitio 2", 2, 6, 1, 1, 50.0, 120.0),
    ]
    flattened_dfs = (incident_rows(incidents), resources, resource_links(incidents))
    assert (
        collect_rows(
            rank_failing_resources(incidents, resources, as_of=utc_timestamp("09-12"))
        )
        == expected
    )
    assert (
        collect_rows(
            rank_failing_resources(*flattened_dfs, as_of=utc_timestamp("09-12"))
        )
        == expected
    )


def test_ranking_window_and_limit_are_configurable(incidents, resources):
    ranking_df = rank_failing_resources(
        incidents, resources, days=8, as_of=utc_timestamp("09-12"), top=1
    )
    assert collect_rows(ranking_df) == [
        (2, "radar", "Sitio 2", 3, 7, 1, 1, 33.33, 90.0)
    ]


@pytest.mark.parametrize(
    ("mode", "figures"), [(Mode.EXACT, (1, 1.8)), (Mode.LAKE, (2, 1.0))]
)
def test_only_lake_mode_counts_duplicate_resource_links(
    spark, resources, mode, figures
):
    duplicates_df = make_df(
        spark, "incidencias", [incident(1, "09-10", "09-10 00:01:45", [1, 1])] * 3
    )
    for links_df in (None, resource_links(duplicates_df)):
        ranking_df = rank_failing_resources(
            duplicates_df, resources, links_df, as_of=utc_timestamp("09-12"), mode=mode
        )
        assert collect_rows(
            ranking_df.select("incidencias_total", "tpr_minutos_promedio")
        ) == [figures]


def test_delay_distribution(flights, airlines):
    assert collect_rows(
        delay_distribution_report(flights, airlines, min_flights=2)
    ) == [
        ("GLOBAL", "Todo el periodo", 3, 30.17, 21.10, 15.50, 51.10, 59.11),
        ("POR AEROLINEA", "Alfa", 2, 15.25, 0.25, 15.25, 15.45, 15.50),
        ("POR FRANJA", "Noche (18-24)", 1, 60.0, 0.0, 60.0, 60.0, 60.0),
        ("POR FRANJA", "Manana (6-12)", 2, 15.25, 0.25, 15.25, 15.45, 15.50),
    ]


def test_delay_distribution_in_lake_mode(flights):
    assert collect_rows(delay_distribution_report(flights, mode=Mode.LAKE)) == [
        ("GLOBAL", "Todo el periodo", 3, 30.0, 25.98, 15.0, 60.0, 60.0),
        ("POR FRANJA", "Manana (6-12)", 2, 15.0, 0.0, 15.0, 15.0, 15.0),
        ("POR FRANJA", "Noche (18-24)", 1, 60.0, None, 60.0, 60.0, 60.0),
    ]


@pytest.mark.parametrize("mode", Mode)
def test_global_row_is_returned_when_no_flights_match(flights, airlines, mode):
    report_df = delay_distribution_report(
        flights, airlines, flight_type="Carga", mode=mode
    )
    assert collect_rows(report_df) == [
        ("GLOBAL", "Todo el periodo", 0, None, None, None, None, None)
    ]


def test_fuel_rate_accepts_column_aliases_and_flattened_incidents(
    flights, airlines, incidents
):
    expected = [
        ("01", "Alfa", "-", 4, 2, 2, 500.0, 50.0),
        ("02", "Beta", "-", 3, 0, 0, 0.0, 0.0),
    ]
    renamed_df = flights.withColumnsRenamed(FLIGHT_ALIASES)
    flattened_dfs = (incident_rows(incidents), flight_links(incidents))
    assert collect_rows(incident_rate_report(flights, airlines, incidents)) == expected
    assert (
        collect_rows(incident_rate_report(renamed_df, airlines, *flattened_dfs))
        == expected
    )


def build_fee_revenue_report(spark, flights_df, fees):
    tickets = [
        ticket(1, 1, 101),
        ticket(2, 2, 101, "Check-in"),
        ticket(3, 5, 100),
        ticket(4, 6, 100),
        ticket(5, 4, 102, "No-show"),
        ticket(6, 99, 100, "Check-in"),
    ]
    categories = [
        category(category_id, *item) for category_id, item in enumerate(fees.items(), 1)
    ]
    return fee_revenue_report(
        make_df(spark, "ticket", tickets),
        make_df(
            spark, "pasajero", [passenger(100, 1), passenger(101, 2), passenger(102, 3)]
        ),
        make_df(spark, "categoria_migratoria", categories),
        flights_df,
    )


def test_fee_revenue_counts_tickets_and_sorts_descending(spark, flights):
    fees = {"Nacional": "12.50", "Internacional": "38.45", "Transito": "18.00"}
    assert collect_rows(build_fee_revenue_report(spark, flights, fees)) == [
        ("Internacional", Decimal("38.45"), 2, Decimal("76.90"), 86.02),
        ("Nacional", Decimal("12.50"), 1, Decimal("12.50"), 13.98),
    ]


def test_share_is_null_without_revenue(spark, flights):
    assert collect_rows(
        build_fee_revenue_report(spark, flights, {"Exento": "0.00"})
    ) == [("Exento", 0, 1, 0, None)]


def test_peak_hours(flights):
    assert collect_rows(peak_hour_report(flights)) == [
        ("HORA PUNTA (06-09h)", "Internacional", 2, 1, 50.0, 15.25, 15.45),
        ("HORA PUNTA (18-21h)", "Internacional", 1, 1, 100.0, 60.0, 60.0),
        ("HORA PUNTA (18-21h)", "Nacional", 1, 0, 0.0, None, None),
        ("NO PUNTA", "Internacional", 1, 1, 100.0, None, None),
        ("NO PUNTA", "Nacional", 1, 0, 0.0, -5.0, -5.0),
    ]


@pytest.mark.parametrize(
    ("options", "first_row"),
    [
        ({"mode": Mode.LAKE}, (2, 0, 0.0, 15.0, 15.0)),
        ({"threshold_minutes": 14}, (2, 2, 100.0, 15.25, 15.45)),
        ({"zone": "-01:00"}, (2, 2, 100.0, 15.5, 15.5)),
    ],
)
def test_peak_hour_options(flights, options, first_row):
    assert collect_rows(peak_hour_report(flights, **options))[0][2:] == first_row
