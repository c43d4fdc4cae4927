"""Checks for what the extracts do not enforce: constraints, foreign keys and allowed labels.

The reports use inner joins and exact label matches, so they would silently drop invalid rows.
"""

import string
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    translate,
    trim,
    zeroifnull,
)

from taxiway import labels
from taxiway.functions.columns import map_value
from taxiway.functions.times import parse_time
from taxiway.operators.frames import union_all
from taxiway.schemas import COLLECTIONS, TABLES, TIME, Table
from taxiway.sources.dataset import RELATIONAL_SOURCES, read_tables_by_name
from taxiway.transforms.deliveries import WHOLE_ROW, RejectReason
from taxiway.transforms.documents import flatten_collections


class Relationship(NamedTuple):
    """A foreign key from a column, or its array elements' ``member``, to a parent's first column."""

    child: str
    column: str
    parent: str
    member: str | None = None


# Foreign keys between the source tables and documents, as extracted.
SOURCE_RELATIONSHIPS = (
    Relationship("pasajero", "id_categoria", "categoria_migratoria"),
    Relationship("ticket", "id_persona", "pasajero"),
    Relationship("ticket", "id_vuelo", "vuelo"),
    Relationship("checkin", "id_ticket", "ticket"),
    Relationship("vuelo", "ruc_aerolinea", "aerolinea"),
    Relationship("vuelo", "placa_aeronave", "aeronave"),
    Relationship("asignaciones", "vuelo_id", "vuelo"),
    Relationship("asignaciones", "recurso_id", "recursos"),
    Relationship("incidencias", "afecta_recursos", "recursos", "recurso_id"),
    Relationship("incidencias", "retrasa_vuelos", "vuelo", "vuelo_id"),
)

# Foreign keys between the declared flat tables, as in the warehouse and the lake catalog.
DECLARED_RELATIONSHIPS = tuple(
    Relationship(table.name, field.name, field.parent)
    for table in TABLES.values()
    for field in table.fields
    if field.parent
)

EXPECTED_LABELS = {
    ("vuelo", "estado"): labels.FLIGHT_STATES,
    ("vuelo", "tipo"): labels.FLIGHT_TYPES,
    ("ticket", "estado_boarding"): labels.TICKET_STATES,
    ("pasajero", "tipo_documento"): labels.DOCUMENT_TYPES,
    ("aeronave", "clase"): labels.AIRCRAFT_CLASSES,
    ("recursos", "tipo"): labels.RESOURCE_TYPES,
    ("incidencias", "gravedad"): tuple(labels.SEVERITY_WEIGHTS),
    ("incidencias", "tipo_incidencia"): labels.INCIDENT_TYPES,
}


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, ordered by table name."""
    return union_all(
        df.agg(lit(name).alias("tabla"), F.count("*").alias("filas"))
        for name, df in tables.items()
    ).orderBy("tabla")


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows violating each declared constraint: not-null, length, time format and key.

    Each row after a key's first counts as one duplicate. Constraints with no violations are omitted.
    """
    dtypes = dict(df.dtypes)
    violation_conditions = {}
    for field in table.fields:
        if field.required:
            violation_conditions[field.name, RejectReason.NULL] = isnull(field.name)
        if field.max_length:
            violation_conditions[field.name, RejectReason.LENGTH] = (
                length(field.name) > field.max_length
            )
        if field.type == TIME and dtypes[field.name] == "string":
            is_unparseable = isnull(parse_time(field.name))
            violation_conditions[field.name, RejectReason.TYPE] = (
                isnotnull(field.name) & is_unparseable
            )

    def violation_struct(column: str, reason: RejectReason, count: Column) -> Column:
        return struct(lit(table.name), lit(column), lit(reason.value), count)

    field_violations = [
        violation_struct(*rule, count_if(condition))
        for rule, condition in violation_conditions.items()
    ]
    key_counts = df.dropna(subset=list(table.key)).groupBy(*table.key).count()
    key_violations = violation_struct(
        WHOLE_ROW, RejectReason.KEY, F.sum(col("count") - 1)
    )
    return (
        df.agg(array(*field_violations).alias("findings"))
        .union(key_counts.agg(array(key_violations)))
        .select(inline("findings"))
        .toDF("tabla", "columna", "regla", "violaciones")
        .filter(col("violaciones") > 0)
    )


def count_orphans(
    tables: Mapping[str, DataFrame], relationships: Iterable[Relationship]
) -> DataFrame:
    """Count non-null references, orphaned references and distinct orphan keys per relationship."""
    return union_all(
        _count_relationship_orphans(tables, relationship)
        for relationship in relationships
    )


def _count_relationship_orphans(
    tables: Mapping[str, DataFrame], relationship: Relationship
) -> DataFrame:
    child, column, parent, member = relationship
    foreign_key = explode(f"{column}.{member}") if member else col(column)
    child_keys = tables[child].select(foreign_key.alias("key"), lit(1).alias("uses"))
    parent_keys = tables[parent].select(
        tables[parent][0].alias("key"), lit(0).alias("uses")
    )
    # A union needs only one shuffle of distinct keys, and duplicate parents do not affect the counts.
    return (
        child_keys.unionByName(parent_keys)
        .filter(isnotnull("key"))
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.min("uses").alias("orphan"))
        .agg(
            lit(f"{child}.{column}").alias("relacion"),
            lit(parent).alias("padre"),
            zeroifnull(F.sum("uses")).alias("referencias"),
            zeroifnull(F.sum(col("uses") * col("orphan"))).alias("huerfanas"),
            zeroifnull(F.sum("orphan")).alias("claves_huerfanas"),
        )
    )


def find_unexpected_labels(
    tables: Mapping[str, DataFrame],
    expected: Mapping[tuple[str, str], Sequence[str]] = EXPECTED_LABELS,
) -> DataFrame:
    """Find values outside each column's allowed labels, including null, and suggest corrections."""
    return union_all(
        tables[table]
        .filter(isnull(column) | ~col(column).isin(*allowed))
        .groupBy(lit(f"{table}.{column}").alias("columna"), col(column).alias("valor"))
        .agg(F.count("*").alias("filas"))
        .withColumn("sugerido", _closest_label(col("valor"), allowed))
        for (table, column), allowed in expected.items()
    )


def _closest_label(value: Column, allowed: Sequence[str]) -> Column:
    normalized = translate(trim(value), string.ascii_uppercase, string.ascii_lowercase)
    return map_value(normalized, {label.lower(): label for label in allowed})


def _load_flat_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    documents = read_tables_by_name(spark, data_dir, *COLLECTIONS)
    return read_tables_by_name(
        spark, data_dir, *RELATIONAL_SOURCES
    ) | flatten_collections(documents)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the relational tables and the flattened document tables."""
    return count_rows(_load_flat_tables(spark, data_dir))


def table_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared database constraints in the extracted tables."""
    tables = _load_flat_tables(spark, data_dir)
    tables["persona"] = tables["pasajero"]
    return union_all(
        count_constraint_violations(df, TABLES[name]) for name, df in tables.items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned references for the foreign keys within and across the source systems."""
    tables = read_tables_by_name(spark, data_dir, *RELATIONAL_SOURCES, *COLLECTIONS)
    return count_orphans(tables, SOURCE_RELATIONSHIPS)


def label_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels outside the documented values, which the reports would drop or miscount."""
    table_names = {table for table, _ in EXPECTED_LABELS}
    return find_unexpected_labels(read_tables_by_name(spark, data_dir, *table_names))
