"""Test data builders with sensible defaults, so that tests set only the relevant fields."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from taxiway.sources.dataset import SCHEMAS, table_path


def utc_timestamp(text: str) -> datetime:
    """Parse a string like ``03-01 06:15`` as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def day(text: str) -> date:
    """Parse a string like ``03-01`` as a date in 2026."""
    return utc_timestamp(text).date()


def flight(
    number: int, scheduled: str = "03-02 10:00", actual: str | None = None, **fields
) -> dict:
    return {
        "id": number,
        "num_vuelo": "QQ0001",
        "hora_programada": utc_timestamp(scheduled),
        "hora_real": utc_timestamp(actual) if actual else None,
        "estado": "Aterrizado",
        "tipo": "Internacional",
        "origen": "AAA",
        "destino": "BBB",
        "placa_aeronave": "P-1",
        "ruc_aerolinea": "01",
        **fields,
    }


def snapshot_row(number: int, snapshot_date: str, **fields) -> dict:
    times = {"hora_programada": "2026-03-02T10:00:00Z", "hora_real": ""}
    return {**flight(number), **times, "fecha_snapshot": day(snapshot_date), **fields}


def ticket(
    number: int, flight_id: int = 1, person: int = 1, state: str = "Embarcado", **fields
) -> dict:
    return {
        "id_ticket": number,
        "precio": Decimal("100.00"),
        "fecha_emision": day("02-01"),
        "estado_boarding": state,
        "id_vuelo": flight_id,
        "id_persona": person,
        **fields,
    }


def passenger(number: int, category: int = 1, **fields) -> dict:
    # Names and document numbers are synthetic test data.
    return {
        "id_persona": number,
        "tipo_documento": "DNI",
        "numero_documento": f"{number:08d}",
        "id_categoria": category,
        "nombre": f"Nombre{number}",
        "apellido": "Prueba",
        "fecha_nacimiento": date(1990, 1, 1),
        **fields,
    }


def category(number: int, name: str, fee: str) -> dict:
    return {"id": number, "nombre": name, "tarifa": Decimal(fee)}


def checkin(
    ticket_id: int, timestamp: datetime, counter: str = "C1", bags: bool = False
) -> dict:
    return {
        "id_ticket": ticket_id,
        "fecha_hora": timestamp,
        "counter": counter,
        "con_equipaje": bags,
    }


def resource(number: int, kind: str | None = "manga", **fields) -> dict:
    return {
        "id": number,
        "nombre_tecnico_locacion": f"Sitio {number}",
        "tipo": kind,
        **fields,
    }


def incident(
    number: int,
    reported: str = "03-02 10:00",
    closed: str | None = None,
    resources: Iterable[int] = (),
    flights: Iterable[int] = (),
    **fields,
) -> dict:
    return {
        "id": number,
        "gravedad": "Leve",
        "descripcion": "Sin detalle",
        "tipo_incidencia": "Otro",
        "fecha_reporte": utc_timestamp(reported).isoformat(),
        "fecha_cierre": utc_timestamp(closed).isoformat() if closed else None,
        "afecta_recursos": [{"recurso_id": resource_id} for resource_id in resources],
        "retrasa_vuelos": [{"vuelo_id": flight_id} for flight_id in flights],
        **fields,
    }


def delivered_file_lines(
    table: str, delivery_date: str, lines: Iterable[str], name: str = "a"
) -> list[dict]:
    """Build one row per line of a delivered file. For CSV, the first line is the header."""
    file_metadata = {
        "archivo": f"{table}/{name}/{delivery_date}",
        "tabla": table,
        "fecha_entrega": day(delivery_date),
    }
    return [
        {**file_metadata, "linea": number, "texto": text}
        for number, text in enumerate(lines, 1)
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the given dataset table."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so that readers never see a partial write."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(target_path)


DATASET_TABLES = (
    "categoria_migratoria pasajero ticket checkin aerolinea aeronave vuelo vuelo_lake recursos"
    " incidencias asignaciones archivo_linea"
).split()


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset from the given tables. Omitted tables are written empty."""
    for table_name in DATASET_TABLES:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
