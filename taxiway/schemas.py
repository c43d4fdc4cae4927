"""Table and document collection definitions for the three source systems.

Readers, loaders and validations all take their columns, types, lengths and keys from here.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PASSENGER_SYSTEM = "ms1"
FLIGHT_SYSTEM = "ms2"
INFRASTRUCTURE_SYSTEM = "ms3"

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
MONEY = DecimalType(10, 2)
MEASURE = DecimalType(6, 2)


def make_struct(**field_types: DataType) -> StructType:
    """Build a struct of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the referenced table."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True
    key: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A relational table, with its fields in file order."""

    system: str
    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields if field.key)

    @property
    def schema(self) -> StructType:
        return make_struct(**{field.name: field.type for field in self.fields})


@dataclass(frozen=True)
class Collection:
    """A collection of nested documents."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_system_tables(system: str, **tables: list[Field]) -> dict[str, Table]:
    return {name: Table(system, name, tuple(fields)) for name, fields in tables.items()}


_PERSON_FIELDS = [
    Field("nombre", TEXT, 50),
    Field("apellido", TEXT, 50),
    Field("fecha_nacimiento", DATE),
]

TABLES: dict[str, Table] = {
    **_build_system_tables(
        PASSENGER_SYSTEM,
        categoria_migratoria=[
            Field("id", ID, key=True),
            Field("nombre", TEXT, 30),
            Field("tarifa", MONEY),
        ],
        persona=[Field("id_persona", ID, key=True), *_PERSON_FIELDS],
        pasajero=[
            Field("id_persona", ID, key=True, parent="persona"),
            Field("tipo_documento", TEXT, 30),
            Field("numero_documento", TEXT, 15),
            Field("id_categoria", ID, parent="categoria_migratoria"),
        ],
        ticket=[
            Field("id_ticket", ID, key=True),
            Field("precio", MONEY),
            Field("fecha_emision", DATE),
            Field("estado_boarding", TEXT, 20),
            Field("id_vuelo", ID, parent="vuelo"),
            Field("id_persona", ID, parent="pasajero"),
        ],
        checkin=[
            Field("id_ticket", ID, key=True, parent="ticket"),
            Field("fecha_hora", TIME),
            Field("counter", TEXT, 10),
            Field("con_equipaje", FLAG),
        ],
        equipaje=[
            Field("id", TEXT, 20, key=True),
            Field("peso", MEASURE),
            Field("id_persona", ID, parent="pasajero"),
            Field("id_vuelo", ID, parent="vuelo"),
        ],
    ),
    **_build_system_tables(
        FLIGHT_SYSTEM,
        aerolinea=[
            Field("ruc", TEXT, 11, key=True),
            Field("nombre", TEXT, 50),
            Field("alianza", TEXT, 20),
        ],
        aeronave=[
            Field("placa", TEXT, 11, key=True),
            Field("modelo", TEXT, 50),
            Field("fabricante", TEXT, 50),
            Field("capacidad", INTEGER),
            Field("clase", TEXT, 10),
        ],
        asiento=[
            Field("codigo", TEXT, 5, key=True),
            Field("placa_aeronave", TEXT, 11, key=True, parent="aeronave"),
        ],
        empleado=[Field("id", ID, key=True), *_PERSON_FIELDS],
        tripulacion=[
            Field("id_empleado", ID, key=True, parent="empleado"),
            Field("num_licencia", TEXT, 20),
        ],
        operativo_tierra=[
            Field("id_empleado", ID, key=True, parent="empleado"),
            Field("area_operativa", TEXT, 30),
        ],
        vuelo=[
            Field("id", ID, key=True),
            Field("num_vuelo", TEXT, 10),
            Field("hora_programada", TIME),
            Field("hora_real", TIME, required=False),
            Field("estado", TEXT, 15),
            Field("tipo", TEXT, 15),
            Field("origen", TEXT, 4),
            Field("destino", TEXT, 4),
            Field("placa_aeronave", TEXT, 11, parent="aeronave"),
            Field("ruc_aerolinea", TEXT, 11, parent="aerolinea"),
        ],
        opera_tripulacion=[
            Field("id_empleado", ID, key=True, parent="tripulacion"),
            Field("id_vuelo", ID, key=True, parent="vuelo"),
        ],
    ),
    **_build_system_tables(
        INFRASTRUCTURE_SYSTEM,
        recurso=[
            Field("id", ID, key=True),
            Field("nombre_tecnico_locacion", TEXT, 100),
            Field("tipo", TEXT, 10),
            Field("estado_acople", TEXT, 20, required=False),
            Field("longitud", MEASURE, required=False),
            Field("clase_max", TEXT, 10, required=False),
            Field("rango_alcance", INTEGER, required=False),
            Field("frecuencia", TEXT, 20, required=False),
        ],
        incidencia=[
            Field("id", ID, key=True),
            Field("gravedad", TEXT, 15),
            Field("descripcion", TEXT),
            Field("tipo_incidencia", TEXT, 30),
            Field("fecha_reporte", TIME),
            Field("fecha_cierre", TIME, required=False),
        ],
        incidencia_afecta_recurso=[
            Field("id_incidencia", ID, key=True, parent="incidencia"),
            Field("id_recurso", ID, key=True, parent="recurso"),
        ],
        incidencia_retrasa_vuelo=[
            Field("id_incidencia", ID, key=True, parent="incidencia"),
            Field("id_vuelo", ID, key=True, parent="vuelo"),
        ],
        asignacion=[
            Field("id_vuelo", ID, key=True, parent="vuelo"),
            Field("id_recurso", ID, key=True, parent="recurso"),
        ],
    ),
}

RESOURCES = Collection(
    "recursos",
    make_struct(
        id=ID,
        nombre_tecnico_locacion=TEXT,
        tipo=TEXT,
        manga=make_struct(estado_acople=TEXT, longitud=MEASURE, clase_max=TEXT),
        radar=make_struct(rango_alcance=INTEGER, frecuencia=TEXT),
    ),
    key=("id",),
    required=("id", "nombre_tecnico_locacion", "tipo"),
)
INCIDENTS = Collection(
    "incidencias",
    make_struct(
        id=ID,
        gravedad=TEXT,
        descripcion=TEXT,
        tipo_incidencia=TEXT,
        fecha_reporte=TEXT,
        fecha_cierre=TEXT,
        afecta_recursos=ArrayType(make_struct(recurso_id=ID)),
        retrasa_vuelos=ArrayType(make_struct(vuelo_id=ID)),
    ),
    key=("id",),
    required=("id", "gravedad", "descripcion", "tipo_incidencia", "fecha_reporte"),
)
ASSIGNMENTS = Collection(
    "asignaciones",
    make_struct(vuelo_id=ID, recurso_id=ID),
    key=("vuelo_id", "recurso_id"),
    required=("vuelo_id", "recurso_id"),
)
COLLECTIONS = {
    collection.name: collection for collection in (RESOURCES, INCIDENTS, ASSIGNMENTS)
}

# The flight system has used two schema versions; this maps each renamed column to its alias.
FLIGHT_ALIASES = {"num_vuelo": "numero", "ruc_aerolinea": "aerolinea_ruc"}


def get_system_tables(system: str) -> list[Table]:
    """Return the declared tables of a source system, parent tables first."""
    return [table for table in TABLES.values() if table.system == system]
