"""Tests that run jobs on small inputs and compare the output with hand-computed results."""

from decimal import Decimal

import pytest

from taxiway import analytics, incremental, quality, reports, transforms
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
    snapshot_row,
    ticket,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_resource_usage_rows(*pairs: tuple[int | None, int | None]) -> list[dict]:
    return [
        {"vuelo_id": flight_id, "recurso_id": resource_id}
        for flight_id, resource_id in pairs
    ]


def make_aircraft(registration: str, seats: int = 100, size_class: str = "C") -> dict:
    return {
        "placa": registration,
        "modelo": "M",
        "fabricante": "F",
        "capacidad": seats,
        "clase": size_class,
    }


FEE_TABLES = {
    "categoria_migratoria": [
        category(1, "Local", "10.00"),
        category(2, "Local", "2.50"),
    ],
    "pasajero": [passenger(1, 1), passenger(2, 2), passenger(3, 9)],
    "vuelo": [
        flight(1, "03-31 23:59"),
        flight(2, "04-01 00:00"),
        flight(3, "04-02", ruc_aerolinea="77"),
        flight(4, estado="Cancelado"),
    ],
    "ticket": [
        ticket(1, 1, 1),
        ticket(2, 1, 1, "Check-in"),
        ticket(3, 1, 2),
        ticket(4, 2, 1),
        ticket(5, 3, 1),
        ticket(6, 4, 2),
        ticket(7, 9, 1, "embarcado"),
        ticket(8, 9, 8),
        ticket(9, 1, 8),
        ticket(10, 1, 3),
    ],
}


def test_billing_rollup_groups_by_category_name_and_counts_distinct_passengers_per_level(
    run,
):
    assert_rows_equal(
        run(reports.fee_billing_rollup, **FEE_TABLES),
        [
            (3, "01", "2026-03", "Local", 3, 2, Decimal("22.50")),
            (3, "01", "2026-04", "Local", 1, 1, Decimal("10.00")),
            (3, "77", "2026-04", "Local", 1, 1, Decimal("10.00")),
            (2, "01", "2026-03", "*", 3, 2, Decimal("22.50")),
            (2, "01", "2026-04", "*", 1, 1, Decimal("10.00")),
            (2, "77", "2026-04", "*", 1, 1, Decimal("10.00")),
            (1, "01", "*", "*", 4, 2, Decimal("32.50")),
            (1, "77", "*", "*", 1, 1, Decimal("10.00")),
            (0, "*", "*", "*", 5, 2, Decimal("42.50")),
        ],
    )


def test_fee_exclusions_use_first_matching_reason(run):
    assert_rows_equal(
        run(reports.fee_exclusions, **FEE_TABLES),
        [
            ("facturable", 5, Decimal("42.50")),
            ("vuelo_cancelado", 1, Decimal("2.50")),
            ("no_viaja", 1, Decimal("10.00")),
            ("vuelo_desconocido", 1, Decimal("0.00")),
            ("pasajero_desconocido", 1, Decimal("0.00")),
            ("categoria_desconocida", 1, Decimal("0.00")),
        ],
    )


def test_nested_flight_documents_avoid_join_fan_out(run):
    refund = ticket(2, precio=Decimal(-30))
    nested_df = run(
        transforms.nest_flight_documents,
        aerolinea=[{"ruc": "01", "nombre": "Sol", "alianza": ""}],
        vuelo=[flight(1), flight(2, estado="Cancelado", ruc_aerolinea="1")],
        ticket=[ticket(1), refund, ticket(3, state="No-show"), ticket(4, 9)],
        asignaciones=make_resource_usage_rows(
            (1, 8), (1, 3), (1, 8), (1, None), (9, 3)
        ),
        incidencias=[incident(7, flights=[1, 1])] * 2 + [incident(5, flights=[1, 9])],
    )
    assert_rows_equal(
        nested_df,
        [
            (1, "Aterrizado", "Sol", 3, 2, Decimal("70.00"), [3, 8], [5, 7]),
            (2, "Cancelado", None, 0, 0, Decimal("0.00"), [], []),
        ],
    )


def test_jet_bridge_conflicts_include_equal_times_and_exclude_45_minute_gaps(run):
    conflicts_df = run(
        analytics.jet_bridge_conflicts,
        recursos=[resource(1), resource(1), resource(2, "radar")],
        vuelo=[
            flight(1, "03-02 10:00"),
            flight(2, "03-02 08:00", "03-02 10:00"),
            flight(3, "03-02 10:44:30"),
            flight(4, "03-02 11:29:30"),
            flight(5, "03-02 11:30", estado="Cancelado"),
        ],
        asignaciones=make_resource_usage_rows(
            *(
                (flight_id, resource_id)
                for flight_id in (1, 1, 2, 3, 4, 5)
                for resource_id in (1, 2)
            )
        ),
    )
    assert_rows_equal(
        conflicts_df,
        [
            (1, 1, utc_timestamp("03-02 10:00"), 2, 0.0),
            (1, 2, utc_timestamp("03-02 10:00"), 2, 0.0),
            (1, 3, utc_timestamp("03-02 10:44:30"), 2, 44.5),
        ],
    )


def test_flags_undersized_jet_bridge_only_when_both_classes_are_known(run):
    bridges = [
        resource(n, manga={"clase_max": size_class})
        for n, size_class in enumerate("BCb", 1)
    ]
    findings_df = run(
        quality.jet_bridge_assignment_audit,
        aeronave=[make_aircraft("P-1")],
        recursos=[*bridges, bridges[0], resource(4, "radar")],
        vuelo=[
            *map(flight, (1, 2, 3)),
            *(flight(flight_id, placa_aeronave="gone") for flight_id in (4, 5)),
            flight(6, estado="Cancelado"),
        ],
        asignaciones=make_resource_usage_rows(
            (1, 1), (1, 1), (1, 2), (2, 2), (2, 3), (3, 4), (3, 9), (4, 1)
        ),
    )
    assert_rows_equal(
        findings_df,
        [
            (1, "manga_pequena", 2, 1, "C"),
            (3, "sin_manga", 0, 0, "C"),
            (5, "sin_manga", 0, 0, None),
        ],
    )


def test_bags_are_counted_once_despite_duplicate_lines_and_tickets(run):
    reconciliation_df = run(
        quality.baggage_reconciliation,
        ticket=[
            ticket(1),
            ticket(2),
            ticket(3, 1, 2, "No-show"),
            ticket(4, 2, 3, "Cancelado"),
        ],
        checkin=[
            checkin(ticket_id, utc_timestamp("03-01"), bags=True)
            for ticket_id in (1, 2, 4)
        ],
        archivo_linea=delivered_file_lines(
            "equipaje", "04-26", ["header", "A,99,1,1", "a,1,5,9"]
        )
        + delivered_file_lines(
            "equipaje", "04-25", ["header", "A,x,1,1", "A,10.5,1,1", "B,2,2,1"]
        ),
    )
    assert_rows_equal(
        reconciliation_df,
        [
            (1, 2, Decimal("12.50"), 1, 0),
            (2, 0, Decimal("0.00"), 0, 1),
            (9, 1, Decimal("1.00"), 1, 0),
        ],
    )


def test_flight_delay_is_split_evenly_across_linked_incidents(run):
    impact_df = run(
        analytics.incident_delay_impact,
        vuelo=[flight(1, actual="03-02 11:30"), flight(2, actual="03-02 09:00")],
        ticket=[ticket(1), ticket(2), ticket(3, state="Emitido"), ticket(4, 2)],
        incidencias=[
            *[incident(1, flights=[1, 1, 2, 9])] * 2,
            incident(2, flights=[1], tipo_incidencia=None),
            incident(3, flights=[1], tipo_incidencia="Inundacion"),
        ],
    )
    assert_rows_equal(
        impact_df, [("Otro", 2, 2, 3, 60.0, 120.0), ("Inundacion", 1, 1, 2, 30.0, 60.0)]
    )


def test_load_factor_counts_seats_once_and_full_flight_is_not_overbooked(run):
    states_by_flight = {
        1: ["Embarcado", "Check-in", "Cancelado"],
        2: ["Embarcado", "No-show", "Emitido"],
    }
    bookings = [
        (flight_id, state)
        for flight_id, states in states_by_flight.items()
        for state in states
    ]
    routes_df = run(
        analytics.route_load_factor,
        aeronave=[make_aircraft("P-1", 2), make_aircraft("P-0", 0)],
        vuelo=[
            *map(flight, (1, 2)),
            flight(3, origen="BBB", destino="AAA"),
            flight(4, placa_aeronave="P-0"),
        ],
        ticket=[
            ticket(n, flight_id, state=state)
            for n, (flight_id, state) in enumerate(bookings)
        ],
    )
    assert_rows_equal(
        routes_df,
        [
            ("01", "AAA", "BBB", 2, 4, 3, 1, 1, 0.75),
            ("01", "BBB", "AAA", 1, 2, 0, 0, 0, 0.0),
        ],
    )


def test_rolling_window_spans_seven_calendar_days_and_equal_rates_share_a_rank(run):
    punctuality_df = run(
        analytics.airline_rolling_punctuality,
        vuelo=[
            flight(1, "03-01 10:00", "03-01 10:15:01"),
            flight(2, "03-07 10:00", "03-07 10:15"),
            flight(3, "03-08 00:00"),
            flight(4, "03-08", ruc_aerolinea="02"),
            flight(5, "03-08", ruc_aerolinea="03", estado="Retrasado"),
        ],
    )
    assert_rows_equal(
        punctuality_df,
        [
            ("01", day("03-01"), 1, 1, 1, 1, 100.0, 1),
            ("01", day("03-07"), 1, 0, 2, 1, 50.0, 1),
            ("01", day("03-08"), 1, 0, 2, 0, 0.0, 1),
            ("02", day("03-08"), 1, 0, 1, 0, 0.0, 1),
            ("03", day("03-08"), 1, 1, 1, 1, 100.0, 3),
        ],
    )


def test_change_feed_emits_deletes_and_reinserts_but_ignores_format_changes(run):
    alternate_schema_fields = {
        "num_vuelo": None,
        "numero": "QQ0001",
        "hora_real": "s/d",
    }
    changes_df = run(
        incremental.snapshot_change_feed,
        vuelo_lake=[
            snapshot_row(1, "04-01"),
            snapshot_row(2, "04-01"),
            snapshot_row(
                1,
                "04-05",
                hora_programada="2026-03-02 05:00:00-05:00",
                **alternate_schema_fields,
            ),
            snapshot_row(1, "04-06", estado="Cancelado", destino="bbb"),
            snapshot_row(2, "04-06"),
        ],
    )
    assert_rows_equal(
        changes_df,
        [
            (1, day("04-01"), "alta", None, None, "Aterrizado"),
            (2, day("04-01"), "alta", None, None, "Aterrizado"),
            (2, day("04-05"), "baja", None, "Aterrizado", None),
            (1, day("04-06"), "cambio", "destino,estado", "Aterrizado", "Cancelado"),
            (2, day("04-06"), "alta", None, None, "Aterrizado"),
        ],
    )


def test_infers_numeric_type_at_exactly_95_percent_threshold(run):
    # The malformed lines are synthetic test data.
    lines = ["id", *["7,-1"] * 18, '"7",1.5', "ñandú, 1", '"",', "1,2,3"]
    assert_rows_equal(
        run(
            quality.infer_file_schemas,
            archivo_linea=delivered_file_lines("tripulacion", "04-25", lines),
        ),
        [
            ("tripulacion", 1, "id", "bigint", 20, 1, 19, 19, 5),
            ("tripulacion", 2, None, "double", 20, 1, 18, 19, 3),
        ],
    )


def test_validates_fields_independently_and_checks_keys_on_valid_rows_only(run):
    # The malformed lines are synthetic test data.
    lines = delivered_file_lines(
        "tripulacion", "04-25", ["header", "7,", "007,a", "", "x," + "L" * 21]
    )
    lines += delivered_file_lines(
        "tripulacion", "04-26", ["header", "7,b", "7,b", "8,", "8,c"]
    )
    assert_rows_equal(
        run(quality.constraint_violations, archivo_linea=lines).drop("tabla"),
        [
            ("*", "formato", 1, 1),
            ("*", "clave", 2, 1),
            ("id_empleado", "tipo", 1, 1),
            ("num_licencia", "longitud", 1, 1),
            ("num_licencia", "nulo", 2, 2),
        ],
    )


def test_repair_time_survival_right_censors_open_incidents(run):
    incidents = [
        *[incident(1, "04-01 10:00", "04-01 10:10:59")] * 2,
        incident(2, "04-24 23:50", tipo_incidencia=None),
        incident(3, "04-24 23:40", "04-25 00:01"),
        incident(4, "04-24 23:30", "04-25 00:00"),
        incident(5, "04-01 10:00", "04-01 11:00"),
        incident(6, "04-01 10:00", "04-01 09:59:59"),
        incident(7, "04-25 00:00:01"),
        incident(8, "04-01", tipo_incidencia="Inundacion"),
    ]
    assert_rows_equal(
        run(analytics.repair_time_survival, incidencias=incidents),
        [("Otro", 10, 5, 1, 0.8), ("Otro", 30, 2, 1, 0.4), ("Otro", 60, 1, 1, 0.0)],
    )


def test_peak_hour_effect_controls_for_airline_confounding(run):
    counts = {("01", "06"): (9, 3), ("01", "09"): (3, 1)}
    counts |= {("02", "20"): (1, 3), ("02", "21"): (3, 9), ("03", "07"): (5, 0)}
    schedule = [
        {"scheduled": f"03-02 {hour}:00", "ruc_aerolinea": airline, "estado": state}
        for (airline, hour), (delayed_count, on_time_count) in counts.items()
        for state in ["Retrasado"] * delayed_count + ["Programado"] * on_time_count
    ]
    effect_df = run(
        analytics.peak_hour_effect,
        vuelo=[flight(n, **fields) for n, fields in enumerate(schedule)],
    )
    assert_rows_equal(effect_df, [("Internacional", 2, 32, 10, 10.0, 1.2, 1.0, False)])
