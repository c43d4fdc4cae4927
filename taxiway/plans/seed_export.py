"""Export the three systems as database seed files with unique keys and valid foreign keys.

The extracts do not enforce referential integrity, so each table is first filtered to the rows whose
parents are exported. Tables are processed in topological order, so dropping a row cascades to all
of its dependents, including those in other systems.
"""

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from taxiway.functions.columns import all_of
from taxiway.operators.frames import first_per_key, create_small_df
from taxiway.operators.joins import broadcast_if_small, skew_join
from taxiway.quality.integrity import (
    DECLARED_RELATIONSHIPS,
    SOURCE_RELATIONSHIPS,
    Relationship,
)
from taxiway.schemas import (
    COLLECTIONS,
    FLIGHT_SYSTEM,
    ID,
    INFRASTRUCTURE_SYSTEM,
    PASSENGER_SYSTEM,
    TABLES,
    get_system_tables,
)
from taxiway.session import map_concurrently
from taxiway.sources.csv_files import LOSSLESS_STYLE, read_csv, write_csv
from taxiway.sources.dataset import RELATIONAL_SOURCES, read_table, read_tables_by_name
from taxiway.sources.documents import read_jsonl, write_jsonl
from taxiway.sources.folders import replacing
from taxiway.sources.scratch import Staged, materialize, new_folder, store_with_metrics
from taxiway.transforms.deliveries import (
    DELIVERED_TABLES,
    DELIVERY_ORDER,
    parse_valid_rows,
)
from taxiway.transforms.documents import has_required_fields
from taxiway.transforms.flights import expand_seats

SYSTEM_BY_TABLE = {
    **{table.name: PASSENGER_SYSTEM for table in get_system_tables(PASSENGER_SYSTEM)},
    **{table.name: FLIGHT_SYSTEM for table in get_system_tables(FLIGHT_SYSTEM)},
    **dict.fromkeys(COLLECTIONS, INFRASTRUCTURE_SYSTEM),
}

RELATIONSHIPS = (
    *(rel for rel in DECLARED_RELATIONSHIPS if rel.child in SYSTEM_BY_TABLE),
    *(rel for rel in SOURCE_RELATIONSHIPS if rel.child in COLLECTIONS),
)

_PARENT_TABLES = {rel.parent for rel in RELATIONSHIPS}
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


class ResolvedTable(NamedTuple):
    """A table's exportable rows, with counts of the rows kept and dropped."""

    rows: DataFrame
    kept: int
    dropped: int


def resolve_references(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    wanted: Iterable[str],
    store: Callable[[str, DataFrame], ResolvedTable] | None = None,
) -> dict[str, ResolvedTable]:
    """Return the ``wanted`` tables and their ancestors, without incomplete documents or orphans.

    Each of ``tables`` must have unique keys, as returned by ``load_source_tables``. An orphaned id
    in an array never drops the document: the array is filtered to exported ids and deduplicated,
    preserving order.

    Tables are staged in scratch space unless a ``store`` callback is given. The callback receives
    each table's name and all its rows with an ``exported`` flag, and only needs to return the
    first column of the exported rows.
    """

    def resolve_table(name: str) -> ResolvedTable:
        flagged_df = _flag_exportable_rows(name, tables[name], resolved)
        return store(name, flagged_df) if store else _stage_resolved_table(flagged_df)

    parents: dict[str, set[str]] = {}
    pending = set(wanted)
    while pending:
        name = pending.pop()
        parents[name] = {rel.parent for rel in RELATIONSHIPS if rel.child == name}
        pending |= parents[name] - parents.keys()

    resolved: dict[str, ResolvedTable] = {}
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while names := sorter.get_ready():
        resolved |= zip(
            names, map_concurrently(spark, resolve_table, names), strict=True
        )
        sorter.done(*names)
    return resolved


def export_systems(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    destination: str,
    system: str | None = None,
) -> DataFrame:
    """Write one or all systems to ``destination/SYSTEM/TABLE``, replacing any previous export.

    Relational tables are written as CSV and collections as JSON Lines. Returns each table's row
    count and id checksum, both read back from the files, and the number of rows dropped.

    Exported tables are written directly, without staging. Reading a parent table back also
    materializes its keys for the child joins. The previous export stays in place until every table
    is written.
    """
    table_names = [
        name
        for name, table_system in SYSTEM_BY_TABLE.items()
        if system in (table_system, None)
    ]
    if not table_names:
        raise ValueError(f"there is no system {system}")
    summary = {}

    def export_table(name: str, flagged_df: DataFrame) -> ResolvedTable:
        key_field = flagged_df.schema[0]
        if name not in table_names:
            return _stage_resolved_table(flagged_df.select(key_field.name, "exported"))
        stored_df, counts = store_with_metrics(
            flagged_df,
            lambda rows: _write_files(
                name, _filter_exportable_rows(rows), target_dirs[name]
            ),
            **_counts(),
        )
        agg_exprs = {
            "rows": count("*"),
            "ids": zeroifnull(F.sum(_sum_of_ids(flagged_df))),
        }
        if name in _PARENT_TABLES:
            typed_key = col(key_field.name).cast(key_field.dataType)
            stored_df, totals = store_with_metrics(
                stored_df, lambda rows: materialize(rows.select(typed_key)), **agg_exprs
            )
        else:
            totals = stored_df.agg(*agg_exprs.values()).toDF(*agg_exprs).first()
        summary[name] = (name, totals["rows"], counts["dropped"], totals["ids"])
        return ResolvedTable(stored_df, **counts)

    with ExitStack() as stack:
        target_dirs = {
            name: stack.enter_context(
                replacing(spark, f"{destination}/{SYSTEM_BY_TABLE[name]}/{name}")
            )
            for name in table_names
        }
        resolve_references(spark, tables, table_names, export_table)
    return create_small_df(
        spark,
        (summary[name] for name in table_names),
        f"tabla string, filas bigint, descartadas bigint, suma_ids {_EXACT_DECIMAL_TYPE}",
    )


def load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load all seventeen tables and collections of a dataset, with unique keys.

    Relational extracts already have unique keys, and documents are deduplicated. Tables that are
    only delivered as files keep the first valid line per key, as the warehouse does.
    """
    tables = read_tables_by_name(spark, data_dir, *RELATIONAL_SOURCES)
    tables |= {
        "persona": tables["pasajero"],
        "asiento": expand_seats(tables["aeronave"]),
    }
    lines = read_table(spark, data_dir, "archivo_linea")
    for table in DELIVERED_TABLES:
        if table.name not in tables:
            tables[table.name] = first_per_key(
                parse_valid_rows(lines, table), table.key, DELIVERY_ORDER
            )
    return {name: df.select(*TABLES[name].columns) for name, df in tables.items()} | {
        name: read_table(spark, data_dir, name).dropDuplicates(list(collection.key))
        for name, collection in COLLECTIONS.items()
    }


def export_seed_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    system: str | None = None,
) -> DataFrame:
    """Export one or all systems as database seed files that satisfy referential integrity."""
    destination = work_dir or new_folder(spark, "seeds")
    return export_systems(
        spark, load_source_tables(spark, data_dir), destination, system
    )


def _flag_exportable_rows(
    name: str, rows: DataFrame, resolved: Mapping[str, ResolvedTable]
) -> DataFrame:
    """Add an ``exported`` flag to every row and remove orphaned ids from array columns."""
    joined_df = rows
    conditions = [has_required_fields(COLLECTIONS[name])] if name in COLLECTIONS else []
    for rel in (rel for rel in RELATIONSHIPS if rel.child == name):
        parent_df, parent_count, _ = resolved[rel.parent]
        parent_keys = broadcast_if_small(
            parent_df.select(parent_df[0].alias(rel.member or rel.column)), parent_count
        )
        if rel.member:
            joined_df = _drop_orphan_members(joined_df, rows, rel, parent_keys)
        else:
            match_column = f"has_{rel.parent}"
            joined_df = skew_join(
                joined_df,
                parent_keys.withColumn(match_column, lit(True)),
                rel.column,
                "left",
            )
            conditions.append(isnotnull(match_column))
    return joined_df.select(*rows.columns, all_of(conditions).alias("exported"))


def _counts() -> dict[str, Column]:
    return {"kept": count_if("exported"), "dropped": count_if(~col("exported"))}


def _filter_exportable_rows(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("exported").drop("exported")


def _stage_resolved_table(flagged_df: DataFrame) -> ResolvedTable:
    staged = Staged(flagged_df, **_counts())
    return ResolvedTable(_filter_exportable_rows(staged.rows), **staged.metrics)


def _write_files(name: str, rows: DataFrame, folder: str) -> DataFrame:
    """Write a table or collection, and return a DataFrame that reads the written files."""
    if name in COLLECTIONS:
        write_jsonl(rows, folder)
        return read_jsonl(rows.sparkSession, folder, COLLECTIONS[name])
    write_csv(rows, folder, LOSSLESS_STYLE)
    return read_csv(rows.sparkSession, folder, rows.columns)


def _drop_orphan_members(
    documents: DataFrame,
    source_df: DataFrame,
    rel: Relationship,
    parent_keys: DataFrame,
) -> DataFrame:
    """Filter one array column to the ids in ``parent_keys``. The lookup shuffles only ids."""
    members = posexplode(array_distinct(f"{rel.column}.{rel.member}"))
    sorted_members = sort_array(
        collect_list(struct("place", struct(rel.member).alias("item")))
    )
    matched_df = (
        skew_join(
            source_df.select("id", members.alias("place", rel.member)),
            parent_keys,
            rel.member,
        )
        .groupBy("id")
        .agg(sorted_members["item"].alias("known"))
    )
    return (
        documents.join(matched_df.hint("merge"), "id", "left")
        .withColumn(rel.column, coalesce("known", array()))
        .drop("known")
    )


def _sum_of_ids(typed_df: DataFrame) -> Column:
    """Build a per-row sum of all ids in ``typed_df``'s schema, including ids nested in arrays."""
    total = lit(0).cast(_EXACT_DECIMAL_TYPE)
    for field in typed_df.schema:
        if field.dataType == ID:
            total += col(field.name).cast(_EXACT_DECIMAL_TYPE)
        elif isinstance(field.dataType, ArrayType):
            ids = col(field.name)[field.dataType.elementType.names[0]]
            total = aggregate(
                ids, total, lambda acc, x: acc + x.cast(_EXACT_DECIMAL_TYPE)
            )
    return total
