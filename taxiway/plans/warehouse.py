"""Load delivered files: flatten documents to CSV and populate the typed warehouse."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from taxiway.functions.columns import any_of, empty_to_null
from taxiway.operators.frames import create_small_df
from taxiway.operators.joins import skew_join
from taxiway.schemas import (
    COLLECTIONS,
    ID,
    INCIDENTS,
    MEASURE,
    RESOURCES,
    TABLES,
    Collection,
    Table,
)
from taxiway.session import map_concurrently
from taxiway.sources.csv_files import count_empty_fields, read_csv, write_csv
from taxiway.sources.dataset import RUN_DATE, read_table
from taxiway.sources.delivered_files import read_delivered_records
from taxiway.sources.folders import save_result, write_output
from taxiway.sources.scratch import Staged, new_folder
from taxiway.transforms.deliveries import (
    DELIVERED_TABLES,
    DELIVERY_ORDER,
    RejectReason,
    select_accepted,
    validate_lines,
    raise_if_rejected,
    select_rejected,
)
from taxiway.transforms.documents import flatten, incident_rows, with_incident_times

# The collections and tables included in routine deliveries.
DELIVERED_DEFINITIONS = (*COLLECTIONS.values(), *DELIVERED_TABLES)


def flatten_to_csv(lines: DataFrame, output_dir: str) -> DataFrame:
    """Flatten valid JSON lines into five CSV tables and quarantine the invalid ones."""
    spark = lines.sparkSession

    def convert_collection(collection: Collection) -> list[tuple]:
        validated = Staged(validate_lines(lines, collection), lines=count("*"))
        rejected_count = write_output(
            select_rejected(validated.rows),
            f"{output_dir}/cuarentena/{collection.name}",
        )
        tables = flatten(collection, select_accepted(validated.rows))

        def export_table(name: str) -> tuple:
            write_csv(tables[name], f"{output_dir}/{name}")
            stored_df = read_csv(spark, f"{output_dir}/{name}", tables[name].columns)
            counts = stored_df.agg(
                count("*"), count_empty_fields(stored_df.columns)
            ).first()
            return (name, validated.metrics["lines"], rejected_count, *counts)

        with validated:
            return map_concurrently(spark, export_table, tables)

    return create_small_df(
        spark,
        (
            row
            for rows in map_concurrently(
                spark, convert_collection, COLLECTIONS.values()
            )
            for row in rows
        ),
        "tabla string, lineas bigint, rechazadas bigint, filas bigint, campos_vacios bigint",
    )


class Warehouse:
    """Typed Parquet tables at ``root/SYSTEM/TABLE``, with key and not-null constraints enforced."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        """Read a previously loaded table."""
        return self.spark.read.schema(TABLES[name].schema).parquet(self._folder(name))

    def load(
        self,
        lines: DataFrame,
        declared: Sequence[Table | Collection] = DELIVERED_DEFINITIONS,
        *,
        strict: bool = False,
    ) -> DataFrame:
        """Overwrite the ``declared`` CSV tables and flattened collections with data from ``lines``.

        The first valid line per key is loaded. Invalid and duplicate lines are quarantined in
        ``root/cuarentena``, as are documents with a value that violates the flat table's schema.
        With ``strict``, any quarantined line fails the load and leaves its table unchanged. Returns
        the row, duplicate and rejected line counts for each table.
        """
        summaries = map_concurrently(
            self.spark,
            lambda definition: self._load_one(lines, definition, strict),
            declared,
        )
        return create_small_df(
            self.spark,
            sorted(row for rows in summaries for row in rows),
            "tabla string, filas bigint, duplicadas bigint, rechazadas bigint",
        )

    def load_inbox(
        self,
        inbox: str,
        declared: Sequence[Table | Collection],
        day: date,
        *,
        strict: bool = False,
    ) -> DataFrame:
        """Run ``load`` on the files under ``inbox``, allowing multiline records and 64-bit ids."""
        records = read_delivered_records(self.spark, inbox, day)
        return self.load(
            records, list(map(_with_max_id_lengths, declared)), strict=strict
        )

    def _load_one(
        self, lines: DataFrame, declared: Table | Collection, strict: bool
    ) -> list[tuple]:
        validated = Staged(_validate_lines(lines, declared), bad=count("motivo"))
        duplicate_keys = Staged(
            _find_duplicate_keys(validated.rows, declared.key),
            duplicates=zeroifnull(F.sum("repeats")),
        )
        with validated, duplicate_keys:
            is_duplicate = struct(*DELIVERY_ORDER) > col("first")
            flagged_df = skew_join(
                validated.rows, duplicate_keys.rows, declared.key, "left"
            ).withColumn(
                "motivo", coalesce("motivo", when(is_duplicate, RejectReason.KEY.value))
            )
            quarantined_df = save_result(
                select_rejected(flagged_df), f"{self.root}/cuarentena/{declared.name}"
            )
            if strict:
                raise_if_rejected(quarantined_df)
            if isinstance(declared, Collection):
                tables = flatten(
                    declared, select_accepted(flagged_df), distinct_links=True
                )
            else:
                tables = {
                    declared.name: select_accepted(flagged_df).select(*declared.columns)
                }
            main_summary, *link_summaries = map_concurrently(
                self.spark, lambda n: self._store(n, tables[n]), tables
            )
        counts = (duplicate_keys.metrics["duplicates"], validated.metrics["bad"])
        return [
            (*main_summary, *counts),
            *((*summary, 0, 0) for summary in link_summaries),
        ]

    def _store(self, name: str, df: DataFrame) -> tuple[str, int]:
        typed_columns = (
            col(field.name).try_cast(field.type) for field in TABLES[name].fields
        )
        write_output(df.select(*typed_columns), self._folder(name))
        return f"{TABLES[name].system}.{name}", self.read(name).count()

    def _folder(self, name: str) -> str:
        return f"{self.root}/{TABLES[name].system}/{name}"


def _with_max_id_lengths(declared: Table | Collection) -> Table | Collection:
    if isinstance(declared, Collection):
        return declared
    fields = (replace(f, max_length=19) if f.type == ID else f for f in declared.fields)
    return replace(declared, fields=tuple(fields))


def _find_duplicate_keys(
    validated_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys with multiple valid lines, each with the position of its first line.

    Only the key and ordering columns are shuffled.
    """
    return (
        select_accepted(validated_df)
        .groupBy(*key_columns)
        .agg(
            F.min(struct(*DELIVERY_ORDER)).alias("first"),
            (count("*") - 1).alias("repeats"),
        )
        .filter(col("repeats") > 0)
    )


def _validate_lines(lines: DataFrame, declared: Table | Collection) -> DataFrame:
    """Validate lines, also checking documents against the typed table's schema.

    Document schemas have no length limits or timestamp types, so those are enforced here.
    """
    validated_df = validate_lines(lines, declared)
    if declared is RESOURCES:
        bridge_length = col("manga.longitud")
        table, has_type_error = (
            TABLES["recurso"],
            bridge_length.isNotNull() & bridge_length.try_cast(MEASURE).isNull(),
        )
    elif declared is INCIDENTS:
        is_closed = empty_to_null("fecha_cierre").isNotNull()
        validated_df = with_incident_times(validated_df.withColumn("closed", is_closed))
        table = TABLES["incidencia"]
        has_type_error = isnull("fecha_reporte") | (
            col("closed") & isnull("fecha_cierre")
        )
    else:
        return validated_df
    struct_fields = (
        field for field in declared.schema if isinstance(field.dataType, StructType)
    )
    nested_paths = {
        name: f"{field.name}.{name}"
        for field in struct_fields
        for name in field.dataType.names
    }
    bounded_fields = (field for field in table.fields if field.max_length)
    is_too_long = any_of(
        length(nested_paths.get(f.name, f.name)) > f.max_length for f in bounded_fields
    )
    reject_reason = when(has_type_error, RejectReason.TYPE.value).when(
        is_too_long, RejectReason.LENGTH.value
    )
    return validated_df.withColumn("motivo", coalesce("motivo", reject_reason)).drop(
        "closed"
    )


def flatten_document_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten the delivered JSON Lines files into five CSV tables, and return a summary of each."""
    lines = read_table(spark, data_dir, "archivo_linea")
    return flatten_to_csv(lines, work_dir or new_folder(spark, "flat"))


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load all delivered files into typed tables with unique keys, and return their row counts."""
    warehouse = Warehouse(spark, work_dir or new_folder(spark, "warehouse"))
    return warehouse.load(read_table(spark, data_dir, "archivo_linea"), strict=strict)


def load_multiline_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the incidents to the inbox as CSV and load them, keeping line breaks in free text."""
    root = work_dir or new_folder(spark, "warehouse")
    table = TABLES["incidencia"]
    incidents = incident_rows(read_table(spark, data_dir, INCIDENTS.name))
    write_csv(incidents, f"{root}/inbox/{table.name}")
    warehouse = Warehouse(spark, root)
    warehouse.load_inbox(f"{root}/inbox", [table], RUN_DATE, strict=strict)
    return warehouse.read(table.name)
