"""Readers for a dataset: a folder with one ``NAME.parquet`` file or folder per extracted table."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxiway.schemas import (
    COLLECTIONS,
    DATE,
    ID,
    TABLES,
    TEXT,
    make_struct,
    get_system_tables,
)
from taxiway.session import map_concurrently
from taxiway.sources import folders

# Default reporting period: from the first day of the season until the midnight at which the
# source systems were extracted.
PERIOD_START = date(2026, 3, 1)
RUN_DATE = date(2026, 4, 25)
AS_OF = datetime.combine(RUN_DATE, time.min, UTC)

# Streams process a backlog in micro-batches of about this size and checkpoint after each one.
BYTES_PER_BATCH = 1 << 33

# Relational tables present in every dataset.
RELATIONAL_SOURCES = (
    "categoria_migratoria",
    "pasajero",
    "ticket",
    "checkin",
    "aerolinea",
    "aeronave",
    "vuelo",
)

# Dated flight table snapshots, with timestamps as strings and the columns of both schema versions.
FLIGHT_SNAPSHOTS = make_struct(
    id=ID,
    fecha_snapshot=DATE,
    numero=TEXT,
    num_vuelo=TEXT,
    hora_programada=TEXT,
    hora_real=TEXT,
    estado=TEXT,
    tipo=TEXT,
    origen=TEXT,
    destino=TEXT,
    placa_aeronave=TEXT,
    aerolinea_ruc=TEXT,
    ruc_aerolinea=TEXT,
)

# Raw lines of the files delivered for ingestion.
DELIVERED_LINES = make_struct(
    archivo=TEXT, linea=ID, tabla=TEXT, fecha_entrega=DATE, texto=TEXT
)

SCHEMAS: dict[str, StructType] = {
    **{name: definition.schema for name, definition in (TABLES | COLLECTIONS).items()},
    # The passenger extract is denormalized to include the person columns.
    "pasajero": StructType([*TABLES["pasajero"].schema, *TABLES["persona"].schema[1:]]),
    "vuelo_lake": FLIGHT_SNAPSHOTS,
    "archivo_linea": DELIVERED_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that copy it in full."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables_with_inferred_schema(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables with ``read_table_with_inferred_schema``, keyed by table name."""
    dfs = map_concurrently(
        spark,
        lambda name: read_table_with_inferred_schema(spark, data_dir, name),
        names,
    )
    return dict(zip(names, dfs, strict=True))


def read_system_tables(
    spark: SparkSession, data_dir: str, system: str
) -> dict[str, DataFrame]:
    """Read a relational system's tables present in the dataset, restoring the source layout."""
    file_names = folders.list_children(spark, data_dir)
    names = [
        table.name
        for table in get_system_tables(system)
        if f"{table.name}.parquet" in file_names
    ]
    if not names:
        raise FileNotFoundError(f"{data_dir} holds no table of {system}")
    tables = read_tables_with_inferred_schema(spark, data_dir, *names)
    if "pasajero" in tables:
        person_cols = TABLES["persona"].columns
        if "persona" not in tables:
            tables["persona"] = tables["pasajero"].select(*person_cols)
        tables["pasajero"] = tables["pasajero"].drop(*person_cols[1:])
    return {name: tables[name] for name in TABLES if name in tables}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream. Each micro-batch contains at least one whole file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a folder unless it is given a glob, which can also match one file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
