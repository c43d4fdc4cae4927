"""A catalog database of external tables and views over the data lake."""

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from taxiway.operators.frames import union_all
from taxiway.sources.folders import absolute_uri


class MissingTableError(LookupError):
    """An expected table is missing from the catalog."""


class LakeCatalog:
    """Registers lake folders as external tables, so redefining one never modifies its files."""

    def __init__(self, spark: SparkSession, database: str, lake_root: str):
        self.spark = spark
        self.database = _validate_identifier(database)
        self._folder = f"{lake_root}/catalog"
        location = self._location(self._folder)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}")

    def full_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{_validate_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.full_name(name))

    def register(self, name: str, path: str, schema: StructType) -> None:
        """Register Parquet data as a table. The update is atomic if the schema is unchanged."""
        table = self.full_name(name)
        location = self._location(path)
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table, so it is left as it is"
                )
            if self.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION {location}"
        )

    def register_together(self, tables: Mapping[str, tuple[str, StructType]]) -> None:
        """Atomically register several tables, given each one's path and schema.

        Each path becomes a partition of the table ``NAME_ediciones``. ``NAME`` is a view filtered
        to the version in the view ``edicion_vigente``, so replacing that view switches them all.
        """
        version = uuid.uuid4().hex
        current_version_view = self.full_name("edicion_vigente")
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {current_version_view} AS SELECT '' AS edicion"
        )
        existing_views = self.views()
        for name, (path, schema) in tables.items():
            view = self.full_name(name)
            versions_table = self.full_name(f"{name}_ediciones")
            if self.spark.catalog.tableExists(view) and name not in existing_views:
                raise ValueError(
                    f"{view} is registered on its own, so it is left as it is"
                )
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {versions_table} ({schema.toNullable().toDDL()})
                USING parquet PARTITIONED BY (edicion STRING)
                LOCATION {self._location(f"{self._folder}/{name}_ediciones")}
            """)
            self.spark.sql(f"""
                ALTER TABLE {versions_table} ADD PARTITION (edicion = '{version}')
                LOCATION {self._location(path)}
            """)
            self.spark.sql(f"""
                CREATE VIEW IF NOT EXISTS {view} AS
                SELECT * EXCEPT (edicion) FROM {versions_table}
                WHERE edicion = (SELECT edicion FROM {current_version_view})
            """)
        self.spark.sql(
            f"ALTER VIEW {current_version_view} AS SELECT '{version}' AS edicion"
        )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.table(name)

    def views(self) -> list[str]:
        """Return the sorted names of the published views."""
        views_df = self.spark.sql(f"SHOW VIEWS IN {self.database}").filter(
            ~col("isTemporary")
        )
        return sorted(row.viewName for row in views_df.collect())

    def preview(self, name: str, num_rows: int = 5) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows of a table."""
        return self.table(name).limit(num_rows)

    def smoke_test(self, names: Iterable[str]) -> DataFrame:
        """Return each table's row count and the distinct count of its first column.

        Raises ``MissingTableError`` if any table does not exist.
        """
        names = list(names)
        missing = [
            n for n in names if not self.spark.catalog.tableExists(self.full_name(n))
        ]
        if missing:
            raise MissingTableError(f"not in {self.database}: {', '.join(missing)}")
        return union_all(map(self._counts, names))

    def _counts(self, name: str) -> DataFrame:
        df = self.table(name)
        return df.agg(
            lit(name).alias("tabla"),
            count("*").alias("filas"),
            count_distinct(df.columns[0]).alias("claves"),
        )

    def _location(self, path: str) -> str:
        escaped = (
            absolute_uri(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"'{escaped}'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name
