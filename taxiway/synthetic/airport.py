"""Generate a synthetic airport at any scale, with referential integrity across all three systems."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from taxiway.functions.times import offset_text
from taxiway.operators.frames import create_small_df
from taxiway.schemas import (
    COLLECTIONS,
    FLIGHT_ALIASES,
    INFRASTRUCTURE_SYSTEM,
    TABLES,
    TEXT,
)
from taxiway.session import map_concurrently
from taxiway.sources.csv_files import write_csv
from taxiway.sources.dataset import FLIGHT_SNAPSHOTS, table_path
from taxiway.sources.documents import write_jsonl
from taxiway.sources.folders import write_output
from taxiway.sources.scratch import materialize
from taxiway.synthetic import flights, infrastructure, people, tickets
from taxiway.synthetic.draws import Season
from taxiway.transforms.flights import expand_seats

# (row count at scale 1, first id) for each base table. Other tables are derived from these.
TABLE_SIZES = {
    "aeronave": (150, 1_000),
    "empleado": (5_000, 1),
    "vuelo": (25_000, 1),
    "persona": (60_000, 100_000),
    "ticket": (25_000, 1),
    "recursos": (500, 1),
    "incidencias": (25_000, 1),
}
MIN_ROWS = 10


def generate_airport(
    spark: SparkSession, config: Season, scale: float = 1.0
) -> dict[str, DataFrame]:
    """Deterministically generate the fourteen tables and three collections, keyed by name."""

    def generate_ids(name: str) -> DataFrame:
        row_count, first_id = TABLE_SIZES[name]
        return spark.range(first_id, first_id + max(round(row_count * scale), MIN_ROWS))

    airlines_df = flights.generate_airlines(spark)
    aircraft_df = flights.generate_aircraft(
        generate_ids("aeronave").select(format_string("OB-%d", "id")), config
    )
    flights_df = materialize(
        flights.generate_flights(
            generate_ids("vuelo"), airlines_df, aircraft_df, config
        )
    )
    staff_df = people.generate_staff(generate_ids("empleado"), config)
    crew_df, ground_staff_df = (
        staff_df.select(col("id").alias("id_empleado"), column).dropna()
        for column in ("num_licencia", "area_operativa")
    )
    tickets_df = materialize(
        tickets.generate_tickets(
            generate_ids("ticket"), generate_ids("persona"), flights_df, config
        )
    )
    resources_df = infrastructure.generate_resources(generate_ids("recursos"), config)
    category_rows = (
        (category_id, name, Decimal(fee))
        for category_id, name, fee, _ in people.CATEGORIES
    )
    return {
        "categoria_migratoria": create_small_df(
            spark, category_rows, TABLES["categoria_migratoria"].schema
        ),
        "persona": people.generate_persons(generate_ids("persona"), config),
        "pasajero": people.generate_passengers(generate_ids("persona"), config),
        "ticket": tickets_df,
        "checkin": tickets.generate_checkins(tickets_df, flights_df, config),
        "equipaje": tickets.generate_bags(tickets_df, config),
        "aerolinea": airlines_df,
        "aeronave": aircraft_df,
        "asiento": expand_seats(aircraft_df).select(*TABLES["asiento"].columns),
        "empleado": staff_df.select(*TABLES["empleado"].columns),
        "tripulacion": crew_df,
        "operativo_tierra": ground_staff_df,
        "vuelo": flights_df,
        "opera_tripulacion": flights.generate_rosters(
            generate_ids("vuelo"), crew_df.select("id_empleado"), config
        ),
        "recursos": resources_df,
        "incidencias": infrastructure.incidents(
            generate_ids("incidencias"), resources_df, flights_df, config
        ),
        "asignaciones": infrastructure.generate_assignments(
            generate_ids("vuelo"), resources_df, config
        ),
    }


def write_seed_files(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write tables as CSV and collections as JSON Lines to ``SYSTEM/NAME``; return row counts."""

    def write_table(name: str) -> tuple[str, int]:
        if name in COLLECTIONS:
            return name, write_jsonl(
                tables[name], f"{output_dir}/{INFRASTRUCTURE_SYSTEM}/{name}"
            )
        return name, write_csv(
            tables[name], f"{output_dir}/{TABLES[name].system}/{name}"
        )

    return create_small_df(
        spark,
        map_concurrently(spark, write_table, tables),
        "tabla string, filas bigint",
    )


def write_dataset(
    tables: Mapping[str, DataFrame],
    delivered_lines_df: DataFrame,
    snapshot_date: date,
    data_dir: str,
) -> None:
    """Write the tables as an input dataset for all jobs, including one dated flight snapshot."""
    snapshot_df = tables["vuelo"].withColumns(
        {
            "fecha_snapshot": lit(snapshot_date),
            **{name: offset_text(name) for name in ("hora_programada", "hora_real")},
            **dict.fromkeys(FLIGHT_ALIASES.values(), lit(None).cast(TEXT)),
        }
    )
    dataset = {
        **tables,
        "pasajero": tables["pasajero"].join(tables["persona"], "id_persona"),
        "vuelo_lake": snapshot_df.select(*FLIGHT_SNAPSHOTS.names),
        "archivo_linea": delivered_lines_df,
    }
    map_concurrently(
        delivered_lines_df.sparkSession,
        lambda name: write_output(dataset[name], table_path(data_dir, name)),
        dataset,
    )
