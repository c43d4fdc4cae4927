"""Generate a small random dataset with a high rate of edge cases.

Timestamps fall on a coarse grid around midnights and a daylight saving transition, so ties and
exact boundary values are frequent. Every foreign key has a hot key and orphaned values. All
names, documents and corrupted lines are synthetic.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from taxiway import labels
from taxiway.schemas import TABLES
from tests.builders import (
    utc_timestamp,
    category,
    checkin,
    day,
    delivered_file_lines,
    flight,
    passenger,
    ticket,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "a,b",
    'di "hola"',
    '"',
    "x\ny",
    "x\r\ny",
    "\r",
    "c:\\",
    "ñ😀",
    "#1",
    "\t",
]
BAD_TIMES = [
    "",
    "s/d",
    "0000-01-01T00:00:00Z",
    "2026-02-30T10:00:00Z",
    "2026-04-20T24:00:00Z",
    "2026-04-20T10:00:00",
    "2026-04-20T10:00:00.5Z",
    "2026-04-20T10:00:00Z\n",
    " 2026-04-20T10:00:00Z",
]
BAD_FIELDS = [
    "",
    '""',
    " 1",
    "+1",
    "1.",
    "1.234",
    "٣",
    "true",
    "2026-02-30",
    "9" * 19,
    "😀" * 10,
    "x" * 60,
]
BAD_VALUES = [
    None,
    "7",
    7,
    1.5,
    True,
    [],
    [7],
    {},
    {"recurso_id": "7"},
    2**31,
    2**63,
    "",
]

FLIGHT_IDS = [-(2**63), -7, *range(1, 300), 2**63 - 1]
PERSON_IDS = [-3, *range(1, 60)]
RESOURCE_IDS = [-2, *range(1, 25)]
AIRLINE_IDS = ["01", "1", "02", "03"]
PLATES = ["P-1", "P-2", "P-3", "p-1", ""]


class _EdgeCaseRandom(random.Random):
    def key(self, known_keys: Sequence, unknown_key: object = 9999):
        """Pick a key, skewed toward one hot key and occasionally returning an unknown one."""
        return self.choices(
            [known_keys[1], self.choice(known_keys), unknown_key], [30, 65, 5]
        )[0]

    def label(self, valid_labels: Sequence[str], nullable: bool = False) -> str | None:
        label = self.choice(list(valid_labels))
        variants = [
            label.upper(),
            label + " ",
            "Crítica",
            "",
            *([None] if nullable else []),
        ]
        return label if self.random() < 0.9 else self.choice(variants)

    def instant(self, fractions: bool = True) -> datetime:
        start = utc_timestamp(
            self.choice(["03-01", "03-08", "04-01", "04-18", "04-25"])
        )
        jitter_seconds = [0] * 8 + [1, -1] + ([1e-6, -1e-6] if fractions else [])
        return start + timedelta(
            minutes=15 * self.randint(-8, 80), seconds=self.choice(jitter_seconds)
        )

    def lateness(self) -> timedelta:
        return timedelta(
            seconds=self.choice([-330, -30, 0, 15, 900, 901, 930, 960, 2700, 90_000])
        )

    def time_text(self, timestamp: datetime) -> str:
        if self.random() < 0.1:
            return self.choice(BAD_TIMES)
        tz = timezone(timedelta(minutes=self.choice([0, 0, -300, 330])))
        text = timestamp.astimezone(tz).isoformat(self.choice("T "), "seconds")
        return text.replace("+00:00", self.choice(["Z", "+00:00"]))

    def id_list(self, field: str, known_keys: Sequence[int]) -> list | None:
        if self.random() < 0.05:
            return None
        items = [
            {field: self.key(known_keys)}
            for _ in range(self.choice([0, 1, 2, 2, 3, 5]))
        ]
        return items + self.choices([[], [None], [{field: None}]], [90, 5, 5])[0]

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[3]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every dataset table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    flights = [_random_flight(rng, flight_id) for flight_id in FLIGHT_IDS]
    return {
        "categoria_migratoria": [
            category(1, "Nacional", "12.50"),
            category(2, "Nacional", "38.45"),
            category(3, " Exento, 😀", "0.00"),
            category(4, "Sin uso", "1.00"),
        ],
        "pasajero": [_random_passenger(rng, person_id) for person_id in PERSON_IDS],
        "ticket": [_random_ticket(rng, ticket_id) for ticket_id in range(-5, 900)],
        "checkin": [
            checkin(
                ticket_id,
                rng.instant(),
                rng.key(["C1", "WEB", "c1", ""], "a,b"),
                ticket_id % 3 == 0,
            )
            for ticket_id in rng.sample(range(-5, 950), 600)
        ],
        "aerolinea": [
            {"ruc": ruc, "nombre": name, "alianza": rng.choice(EDGE_CASE_STRINGS)}
            for ruc, name in zip(
                [*AIRLINE_IDS, "04"], ["Sol", "Sol", 'A, "B"', "", "Z"], strict=True
            )
        ],
        "aeronave": [
            {
                "placa": plate,
                "modelo": "",
                "fabricante": "x\ny",
                "capacidad": seats,
                "clase": size_class,
            }
            for plate, seats, size_class in zip(
                PLATES, [8, 2, 0, -1, 601], "CEFc?", strict=True
            )
        ],
        "vuelo": flights,
        "vuelo_lake": [
            row
            for flight_row in flights[::2]
            for row in _random_snapshot_rows(rng, flight_row)
        ],
        "recursos": rng.with_copies(
            [_random_resource(rng, resource_id) for resource_id in RESOURCE_IDS]
        ),
        "incidencias": rng.with_copies(
            [_random_incident(rng, incident_id) for incident_id in range(-2, 130)]
        ),
        "asignaciones": rng.with_copies([_random_assignment(rng) for _ in range(500)]),
        "archivo_linea": _random_deliveries(rng),
    }


def _random_flight(rng: _EdgeCaseRandom, flight_id: int) -> dict:
    scheduled = rng.instant()
    return flight(
        flight_id,
        num_vuelo=rng.choice(["QQ1", "😀ñ1", "Z", *EDGE_CASE_STRINGS]),
        hora_programada=scheduled,
        hora_real=scheduled + rng.lateness() if rng.random() < 0.8 else None,
        estado=rng.label([*labels.FLIGHT_STATES, labels.LANDED, labels.DELAYED]),
        tipo=rng.label([*labels.FLIGHT_TYPES, labels.INTERNATIONAL]),
        origen=rng.choice(["AAA", "BBB"]),
        destino=rng.choice(["AAA", "BBB", "aaa"]),
        placa_aeronave=rng.key(PLATES, "none"),
        ruc_aerolinea=rng.key(AIRLINE_IDS, "99"),
    )


def _random_snapshot_rows(rng: _EdgeCaseRandom, flight_row: dict) -> list[dict]:
    rows = []
    for snapshot_date in ["03-28", "04-07", "04-20", "04-21"]:
        for column in rng.sample(list(flight_row)[1:], rng.choice([0, 0, 1, 3])):
            flight_row = {**flight_row, column: _random_flight(rng, 0)[column]}
        actual_time = flight_row["hora_real"]
        row = {
            **flight_row,
            "fecha_snapshot": day(snapshot_date),
            "hora_programada": rng.time_text(flight_row["hora_programada"]),
            "hora_real": (
                rng.time_text(actual_time) if actual_time else rng.choice(["", None])
            ),
        }
        if rng.random() < 0.6:
            row |= {
                "numero": row.pop("num_vuelo"),
                "aerolinea_ruc": row.pop("ruc_aerolinea"),
            }
        if rng.random() < 0.05:
            row |= {"numero": rng.choice([None, "other"]), "aerolinea_ruc": None}
        if rng.random() < 0.8:
            rows.append(row)
    return rows


def _random_passenger(rng: _EdgeCaseRandom, person_id: int) -> dict:
    return passenger(
        person_id,
        rng.key([1, 2, 3]),
        tipo_documento=rng.label(labels.DOCUMENT_TYPES[:2]),
        numero_documento=rng.choice(["", " ", "x1", " X1", "01", *map(str, range(20))]),
        nombre=rng.choice(["Ñusta", " ñUSTA ", "Nusta", "", 'A,"B"', "Ñusta\t"]),
        apellido=rng.choice(["Éxito", "éxito ", " "]),
        fecha_nacimiento=rng.choice(
            [date(1900, 1, 1), date(1899, 12, 31), date(2000, 2, 29)]
        ),
    )


def _random_ticket(rng: _EdgeCaseRandom, ticket_id: int) -> dict:
    return ticket(
        ticket_id,
        rng.key(FLIGHT_IDS[1:]),
        rng.key(PERSON_IDS),
        rng.label([*labels.TICKET_STATES, labels.BOARDED, labels.BOARDED]),
        precio=Decimal(rng.choice(["0.00", "-5.10", "99999999.99", "120.50", "80.00"])),
        fecha_emision=rng.instant().date(),
    )


def _random_resource(rng: _EdgeCaseRandom, resource_id: int) -> dict:
    bridge = {
        "estado_acople": rng.choice([None, *EDGE_CASE_STRINGS]),
        "longitud": rng.choice(
            [None, Decimal("0.00"), Decimal("40.50"), Decimal("-9999.99")]
        ),
        "clase_max": rng.label(labels.AIRCRAFT_CLASSES, nullable=True),
    }
    return {
        "id": resource_id,
        "nombre_tecnico_locacion": rng.choice([None, "n" * 150, *EDGE_CASE_STRINGS]),
        "tipo": rng.label(["manga", "manga", "radar"], nullable=True),
        "manga": rng.choice([None, bridge, bridge]),
        "radar": rng.choice(
            [None, {"rango_alcance": rng.choice([None, 80]), "frecuencia": None}]
        ),
    }


def _random_incident(rng: _EdgeCaseRandom, incident_id: int) -> dict:
    reported_at = rng.instant(fractions=False)
    closed_at = reported_at + timedelta(
        minutes=rng.choice([-90.5, 0, 15, 45, 100.5, 600, 1440, 4320])
    )
    return {
        "id": incident_id,
        "gravedad": rng.label(list(labels.SEVERITY_WEIGHTS), nullable=True),
        "descripcion": rng.choice([None, 'largo, "y" ' * 3000, *EDGE_CASE_STRINGS]),
        "tipo_incidencia": rng.label(labels.INCIDENT_TYPES, nullable=True),
        "fecha_reporte": rng.time_text(reported_at) if rng.random() < 0.97 else None,
        "fecha_cierre": rng.time_text(closed_at) if rng.random() < 0.9 else None,
        "afecta_recursos": rng.id_list("recurso_id", RESOURCE_IDS),
        "retrasa_vuelos": rng.id_list("vuelo_id", FLIGHT_IDS),
    }


def _random_assignment(rng: _EdgeCaseRandom) -> dict:
    return {
        "vuelo_id": rng.key(FLIGHT_IDS, rng.choice([None, 9999])),
        "recurso_id": rng.key(RESOURCE_IDS, rng.choice([None, 9999])),
    }


def _random_deliveries(rng: _EdgeCaseRandom) -> list[dict]:
    def random_id() -> str:
        return f"{rng.key(range(70)):0{rng.choice([1, 3])}d}"

    record_factories = {
        "ticket": lambda: list(_random_ticket(rng, rng.key(range(860, 930))).values()),
        "checkin": lambda: [
            random_id(),
            rng.time_text(rng.instant()),
            "C,1",
            rng.choice("01"),
        ],
        "equipaje": lambda: [
            f"E{random_id()}",
            "18.5",
            rng.key(PERSON_IDS),
            rng.key(FLIGHT_IDS[1:]),
        ],
        "empleado": lambda: [
            random_id(),
            rng.choice(EDGE_CASE_STRINGS),
            "Prueba",
            "1980-02-29",
        ],
        "tripulacion": lambda: [random_id(), "L-1"],
        "operativo_tierra": lambda: [random_id(), "Rampa"],
        "opera_tripulacion": lambda: [random_id(), rng.key(FLIGHT_IDS[:80])],
    }
    document_factories = {
        "recursos": lambda: _random_resource(rng, rng.key(RESOURCE_IDS)),
        "incidencias": lambda: _random_incident(rng, rng.key(range(100, 160))),
        "asignaciones": lambda: _random_assignment(rng),
    }
    lines = delivered_file_lines("desconocida", "04-25", ["a,b", "1,2"])
    for delivery_date, name in [
        ("04-25", "z"),
        ("04-26", "a"),
        ("04-26", "B"),
        ("04-27", "A"),
    ]:
        for table, make_record in record_factories.items():
            header = ",".join(TABLES[table].columns[: rng.choice([1, 9, 9])])
            csv_lines = [
                _random_csv_line(rng, make_record(), header) for _ in range(90)
            ]
            lines += delivered_file_lines(
                table, delivery_date, [header, *csv_lines], name
            )
        for table, make_document in document_factories.items():
            lines += delivered_file_lines(
                table,
                delivery_date,
                [_random_json_line(rng, make_document()) for _ in range(60)],
                name,
            )
    return rng.sample(lines, len(lines))


def _random_csv_line(rng: _EdgeCaseRandom, values: list, header: str) -> str:
    fields = [
        (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.1
            else text
        )
        for text in map(str, values)
    ]
    fields = [
        rng.choice(BAD_FIELDS) if rng.random() < 0.05 else field for field in fields
    ]
    line = ",".join(fields)
    corrupt_lines = [
        "",
        header,
        line + ",",
        line + '"',
        '"' + line,
        '"a"b' + line,
        fields[0],
        line + "\n",
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.1 else line


def _random_json_line(rng: _EdgeCaseRandom, document: dict) -> str:
    if rng.random() < 0.4:
        nested = [document.get("radar"), *(document.get("afecta_recursos") or [])]
        target = rng.choice([document, *filter(None, nested)])
        key = rng.choice([*target, "otra", "ID"])
        target[key] = rng.choice(BAD_VALUES)
        if rng.random() < 0.2:
            del target[key]
    line = json.dumps(document, ensure_ascii=rng.random() < 0.5, default=float)
    corrupt_lines = [
        "",
        " ",
        "null",
        "7",
        f"[{line}]",
        line[:-1],
        line + "x",
        line + line,
        f"{line},0]",
    ]
    return rng.choice([*corrupt_lines, f" {line}\t"]) if rng.random() < 0.15 else line
