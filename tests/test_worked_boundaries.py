"""Boundary and tie-breaking tests for audits and timeline analyses, with hand-computed results."""

from datetime import date

import pytest

from taxiway import analytics, quality, reports
from tests.builders import (
    utc_timestamp,
    checkin,
    day,
    delivered_file_lines,
    flight,
    incident,
    passenger,
    resource,
    snapshot_row,
    ticket,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_csv_records(table: str, lines) -> list[dict]:
    return delivered_file_lines(table, "04-25", ["header", *lines])


def make_flight_leg(
    flight_id: int, scheduled: str, route: str, actual: str | None = None, **fields
) -> dict:
    return flight(
        flight_id, scheduled, actual, origen=route[0], destino=route[1], **fields
    )


def test_boarding_audit_flags_lateness_strictly_after_scheduled_time_and_date(run):
    result = run(
        quality.boarding_consistency_audit,
        vuelo=[flight(1, "03-02 23:59"), flight(2, estado="Cancelado")],
        ticket=[
            ticket(1, fecha_emision=day("03-02")),
            ticket(2, fecha_emision=day("03-03")),
            ticket(3, 2, state="Check-in"),
            ticket(4, 2, state="Cancelado"),
            ticket(5, 9, state="No-show", fecha_emision=day("12-31")),
            ticket(6, state="embarcado"),
        ],
        checkin=[
            checkin(1, utc_timestamp("03-02 23:59")),
            checkin(2, utc_timestamp("03-02 23:59:01")),
            checkin(5, utc_timestamp("12-31")),
            checkin(99, utc_timestamp("03-02")),
        ],
    )
    assert_rows_equal(
        result,
        [
            (2, "checkin_tardio", 1, "Embarcado"),
            (2, "emision_tardia", 1, "Embarcado"),
            (3, "sin_checkin", 2, "Check-in"),
            (3, "vuelo_cancelado", 2, "Check-in"),
            (5, "checkin_indebido", 9, "No-show"),
        ],
    )


def test_roster_audit_requires_three_to_six_distinct_licensed_members(run):
    crews = {1: "123", 2: "123456", 3: "1234567", 4: "122", 5: "1289", 7: "1", 99: "1"}
    roster = [
        f"{employee_id},{flight_id}"
        for flight_id, crew in crews.items()
        for employee_id in crew
    ]
    result = run(
        quality.crew_roster_audit,
        vuelo=[*map(flight, range(1, 7)), flight(7, estado="Cancelado")],
        archivo_linea=make_csv_records("opera_tripulacion", [*roster, "002,4", "x,4"])
        + make_csv_records(
            "tripulacion", [f"{employee_id},L" for employee_id in range(1, 8)] + ["8,"]
        )
        + make_csv_records(
            "empleado", [f"{employee_id},A,B,1990-01-01" for employee_id in range(1, 9)]
        ),
    )
    assert_rows_equal(result, [(3, 7, 0, 0), (4, 2, 0, 0), (5, 4, 2, 1), (6, 0, 0, 0)])


def test_label_suggestions_ignore_case_and_spaces_but_not_accents(run):
    result = run(
        quality.label_domain_audit,
        vuelo=[
            flight(1, estado=" CANCELADO "),
            flight(2, estado="Cancelado\t"),
            flight(3),
        ],
        ticket=[ticket(1, state="Aterrizado")],
        recursos=[resource(1, None)],
        incidencias=[incident(1, gravedad="Crítica")] * 2,
    )
    assert_rows_equal(
        result,
        [
            ("vuelo.estado", " CANCELADO ", 1, "Cancelado"),
            ("vuelo.estado", "Cancelado\t", 1, None),
            ("ticket.estado_boarding", "Aterrizado", 1, None),
            ("recursos.tipo", None, 1, None),
            ("incidencias.gravedad", "Crítica", 2, None),
        ],
    )


def test_lake_reconciliation_compares_parsed_timestamps_in_either_schema(run):
    alternate_schema_fields = {
        "num_vuelo": None,
        "numero": "QQ0001",
        "hora_real": "never",
    }
    result = run(
        quality.lake_source_reconciliation,
        vuelo=[flight(1), flight(2, actual="03-02 10:05"), flight(3)],
        vuelo_lake=[
            snapshot_row(
                1,
                "04-02",
                hora_programada="2026-03-02 05:00:00-05:00",
                **alternate_schema_fields,
            ),
            snapshot_row(2, "04-02", tipo="internacional", destino="BBB "),
            snapshot_row(3, "04-01"),
            snapshot_row(4, "04-02"),
        ],
    )
    assert_rows_equal(
        result,
        [
            (2, "distinto", "destino,hora_real,tipo"),
            (3, "solo_fuente", None),
            (4, "solo_lago", None),
        ],
    )


def test_dialects_disagree_on_lateness_only_between_15_and_16_minutes(run):
    actual_times = ["03-02 10:15", "03-02 10:15:30", "03-02 10:16", "03-02 09:57:30"]
    result = run(
        reports.report_dialect_parity,
        vuelo=[
            *(
                flight(flight_id, actual=time)
                for flight_id, time in enumerate(actual_times)
            ),
            flight(5, actual="03-02 12:00", estado="Cancelado"),
            flight(6, actual="03-02 10:00:30", ruc_aerolinea="02"),
            flight(7, estado="Retrasado", tipo="Nacional"),
        ],
    )
    assert_rows_equal(
        result,
        [
            (
                "01",
                "Internacional",
                4,
                2,
                1,
                1,
                11.0,
                11.0,
                (243.5 / 4) ** 0.5,
                (226 / 3) ** 0.5,
            ),
            ("02", "Internacional", 1, 0, 0, 0, 0.5, 0.0, 0.0, None),
            ("01", "Nacional", 1, 1, 1, 0, None, None, None, None),
        ],
    )


def test_identity_clusters_are_transitive_and_ignore_blank_or_placeholder_values(run):
    placeholder_fields = {
        "nombre": "Eva",
        "fecha_nacimiento": date(1900, 1, 1),
        "numero_documento": " ",
    }
    result = run(
        analytics.passenger_identity_clusters,
        pasajero=[
            passenger(3, numero_documento="X1"),
            passenger(2, numero_documento=" x1", tipo_documento="dni", nombre="ÁNGEL "),
            passenger(1, nombre="ángel"),
            passenger(
                4, nombre="Angel", numero_documento="X1", tipo_documento="Pasaporte"
            ),
            *(passenger(passenger_id, **placeholder_fields) for passenger_id in (5, 6)),
            *(passenger(passenger_id, nombre="") for passenger_id in (7, 8)),
        ],
    )
    assert_rows_equal(
        result, [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 9))]
    )


def test_incident_exposure_includes_report_time_and_excludes_close_time(run):
    assignments = [(1, 5), (1, 5), (1, 6), (2, 5), (9, 5), (None, 5)]
    result = run(
        analytics.flights_exposed_to_incidents,
        vuelo=[flight(1), flight(2, estado="Cancelado")],
        asignaciones=[
            {"vuelo_id": flight_id, "recurso_id": resource_id}
            for flight_id, resource_id in assignments
        ],
        incidencias=[
            *[incident(1, "03-02 10:00", None, [5, 5], [1, 1], gravedad="Critica")] * 2,
            incident(2, "03-01", "03-02 10:00:01", [5], [2], gravedad=None),
            incident(3, "03-01", None, [5], gravedad="Moderada", fecha_cierre="soon"),
            incident(4, "03-01", "03-02 10:00", [5, 6], [1]),
            incident(5, "03-02 10:00:01", None, [5, 6], [1]),
        ],
    )
    assert_rows_equal(result, [(1, 5, 3, 7, 1)])


def test_availability_merges_adjacent_outages_and_clips_to_period(run):
    result = run(
        analytics.resource_availability,
        recursos=[resource(1), resource(1), resource(2)],
        incidencias=[
            incident(1, "02-28", "03-01 01:00", [1, 1, 9]),
            incident(2, "03-01 01:00", "03-01 02:00", [1]),
            incident(3, "03-01 02:00:01", "03-01 02:00:11", [1]),
            incident(4, "04-24 23:59", None, [1]),
            incident(5, "03-05", "03-05", [2]),
            incident(6, "03-07", "03-06", [2]),
            incident(7, "04-25", None, [2]),
        ],
    )
    assert_rows_equal(
        result, [(1, 3, 7270, 7200, 1 - 7270 / (55 * 86_400)), (2, 0, 0, 0, 1.0)]
    )


def test_delay_chain_allows_six_hour_gaps_and_cancellations_but_ends_at_on_time_flight(
    run,
):
    delayed_status = {"estado": "Retrasado"}
    result = run(
        analytics.aircraft_delay_chains,
        vuelo=[
            flight(1, "03-02 00:00", "03-02 00:15:30"),
            flight(2, "03-02 03:00", estado="Cancelado"),
            flight(3, "03-02 06:00", "03-02 05:55", **delayed_status),
            flight(5, "03-02 12:00:01", **delayed_status),
            flight(4, "03-02 12:00:01", **delayed_status),
            flight(6, "03-02 13:00", "03-02 13:15"),
            flight(7, "03-02 14:00", **delayed_status),
            flight(8, "03-02 15:00", placa_aeronave="p-1", **delayed_status),
        ],
    )
    assert_rows_equal(result, [(1, 3, "P-1", 2, 10.5), (4, 5, "P-1", 2, None)])


def test_duty_period_ends_when_gap_exceeds_eight_hours(run):
    result = run(
        analytics.crew_duty_periods,
        vuelo=[
            make_flight_leg(1, "03-02 00:00", "AB"),
            make_flight_leg(3, "03-02 08:00", "cD"),
            make_flight_leg(2, "03-02 08:00", "BC"),
            make_flight_leg(4, "03-02 12:00", "DE", estado="Cancelado"),
            make_flight_leg(5, "03-02 16:00:36", "XY"),
        ],
        archivo_linea=make_csv_records(
            "opera_tripulacion", [f"7,{n}" for n in (1, 1, 2, 3, 4, 5, 99)]
        ),
    )
    assert_rows_equal(
        result,
        [
            (7, utc_timestamp("03-02 00:00"), utc_timestamp("03-02 08:00"), 3, 1, None),
            (
                7,
                utc_timestamp("03-02 16:00:36"),
                utc_timestamp("03-02 16:00:36"),
                1,
                0,
                8.01,
            ),
        ],
    )


def test_connections_allow_up_to_six_hours_and_are_tight_under_45_minutes(run):
    itineraries = {
        1: [1, 1, 2],
        2: [1, 3],
        3: [1, 4],
        4: [1, 5],
        5: [1, 6, 3],
        6: [1, 7, 3],
    }
    bookings = [
        (flight_id, passenger_id)
        for passenger_id, flight_ids in itineraries.items()
        for flight_id in flight_ids
    ]
    result = run(
        analytics.passenger_connections,
        vuelo=[
            make_flight_leg(1, "03-02 06:00", "AB", "03-02 11:15"),
            make_flight_leg(2, "03-02 07:00", "BC", "03-02 11:59:59"),
            make_flight_leg(3, "03-02 12:00", "BC", "03-02 12:00"),
            make_flight_leg(4, "03-02 12:00:01", "BC"),
            make_flight_leg(5, "03-02 06:00", "BC"),
            make_flight_leg(6, "03-02 08:00", "XY", estado="Cancelado"),
            make_flight_leg(7, "03-02 08:00", "XY"),
        ],
        ticket=[
            *(
                ticket(ticket_id, *booking)
                for ticket_id, booking in enumerate(bookings)
            ),
            ticket(50, 2, 3, "No-show"),
        ],
    )
    assert_rows_equal(result, [("A", "B", "C", 3, 3, 260.0, 1)])
