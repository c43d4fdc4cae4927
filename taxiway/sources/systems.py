"""Extract and load entire source systems, backed by live databases or file extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from taxiway.schemas import (
    COLLECTIONS,
    INFRASTRUCTURE_SYSTEM,
    TABLES,
    Collection,
    get_system_tables,
)
from taxiway.sources.database import Database
from taxiway.sources.dataset import read_table, read_system_tables, table_path
from taxiway.sources.documents import DocumentStore, read_jsonl
from taxiway.sources.folders import exists

_JDBC_PREFIX = "jdbc:"
_MONGODB_PREFIXES = ("mongodb://", "mongodb+srv://")


def extract_system(
    spark: SparkSession,
    system: str,
    source: str,
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Return a system's tables or collections as DataFrames, keyed by name.

    ``source`` is a JDBC URL, a MongoDB URI, a dataset path, or a directory of JSON Lines exports.
    """
    if system == INFRASTRUCTURE_SYSTEM:
        return {
            name: _read_collection(spark, source, spec)
            for name, spec in COLLECTIONS.items()
        }
    if source.startswith(_JDBC_PREFIX):
        database = Database(spark, source, properties or {})
        return {
            table.name: database.read_table(table.name)
            for table in get_system_tables(system)
        }
    return read_system_tables(spark, source, system)


def load_system(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    properties: Mapping[str, str] | None = None,
    *,
    replace: bool = False,
) -> None:
    """Bulk-load tables into a JDBC database, or collections into MongoDB, in the order given."""
    for name, df in tables.items():
        if name in COLLECTIONS:
            DocumentStore(spark, target).load(df, COLLECTIONS[name], replace=replace)
        else:
            database = Database(spark, target, properties or {})
            database.load_table(df, TABLES[name], replace=replace)


def _read_collection(
    spark: SparkSession, source: str, collection: Collection
) -> DataFrame:
    if source.startswith(_MONGODB_PREFIXES):
        return DocumentStore(spark, source).read(collection)
    if exists(spark, table_path(source, collection.name)):
        return read_table(spark, source, collection.name)
    folder = f"{source}/{collection.name}"
    return read_jsonl(
        spark, folder if exists(spark, folder) else f"{folder}.jsonl", collection
    )
