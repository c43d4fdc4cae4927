"""Build a current-state table, a change feed and an SCD Type 2 history from full flight snapshots."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from taxiway.functions.columns import differing_fields
from taxiway.incremental.progress import get_applied_dates, get_pending_dates
from taxiway.operators.frames import create_small_df
from taxiway.schemas import DATE, FLAG, ID, INTEGER, TEXT, TIME, make_struct
from taxiway.sources.dataset import read_table
from taxiway.sources.folders import save_result
from taxiway.sources.scratch import new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.conform import (
    FLIGHT_ATTRIBUTES,
    list_snapshot_dates,
    get_snapshot,
    typed_flights,
)

CURRENT_FLIGHTS_SCHEMA = make_struct(
    id=ID,
    estado=TEXT,
    placa_aeronave=TEXT,
    ruc_aerolinea=TEXT,
    hora_programada=TIME,
    hora_real=TIME,
    primera_fecha=DATE,
    ultima_fecha=DATE,
    eliminado=FLAG,
)
FLIGHT_HISTORY_SCHEMA = make_struct(
    id=ID,
    version=INTEGER,
    estado=TEXT,
    placa_aeronave=TEXT,
    hora_programada=TIME,
    valido_desde=DATE,
    valido_hasta=DATE,
)

_MERGE_COLUMNS = (
    "estado",
    "placa_aeronave",
    "ruc_aerolinea",
    "hora_programada",
    "hora_real",
)
_TRACKED_COLUMNS = ("estado", "placa_aeronave", "hora_programada")


def get_current_flights_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Return the current-state table maintained by ``merge_snapshot``."""
    return StoredTable(
        spark, f"{work_dir}/vuelo_actual", CURRENT_FLIGHTS_SCHEMA, ["id"]
    )


def get_flight_history_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Return the SCD Type 2 history table maintained by ``update_history``."""
    return StoredTable(
        spark, f"{work_dir}/vuelo_historia", FLIGHT_HISTORY_SCHEMA, ["id", "version"]
    )


def merge_snapshot(
    table: StoredTable, snapshot_df: DataFrame, snapshot_date: date
) -> None:
    """Merge a full snapshot, soft-deleting flights missing from the latest snapshot.

    Snapshots may be merged in any order. A full snapshot affects every row, so the table is
    overwritten rather than upserted.
    """
    latest_date = max([snapshot_date, *get_applied_dates(table)])
    values = struct(*_MERGE_COLUMNS)
    date_lit = lit(snapshot_date)
    stored_df = table.read().select(
        "id", "primera_fecha", "ultima_fecha", values.alias("stored")
    )
    incoming_df = typed_flights(snapshot_df).select(
        "id", date_lit.alias("seen"), values.alias("incoming")
    )
    last_seen = greatest("ultima_fecha", "seen")
    latest_values = when(col("seen") == last_seen, col("incoming")).otherwise(
        col("stored")
    )
    merged_df = stored_df.join(incoming_df, "id", "full").select(
        "id",
        latest_values.alias("latest"),
        least("primera_fecha", "seen").alias("primera_fecha"),
        last_seen.alias("ultima_fecha"),
        (last_seen < lit(latest_date)).alias("eliminado"),
    )
    table.replace(merged_df.select("*", "latest.*"), label=snapshot_date.isoformat())


def update_history(
    table: StoredTable, snapshot_df: DataFrame, snapshot_date: date
) -> None:
    """Apply the next snapshot to the SCD Type 2 history, closing and opening versions as needed.

    Only closed and new versions are upserted; unchanged versions are left as they are.
    """
    if not get_pending_dates(table, [snapshot_date]):
        return
    columns = FLIGHT_HISTORY_SCHEMA.names[1:]
    latest_df = (
        table.read()
        .groupBy("id")
        .agg(max_by(struct(*columns), "version").alias("last"))
    )
    latest = col("last")
    incoming = col("seen")
    date_lit = lit(snapshot_date)
    incoming_df = typed_flights(snapshot_df).select(
        "id", struct(*_TRACKED_COLUMNS).alias("seen")
    )
    is_open = latest.isNotNull() & latest["valido_hasta"].isNull()
    is_unchanged = is_open & incoming.eqNullSafe(
        struct(*(latest[name].alias(name) for name in _TRACKED_COLUMNS))
    )
    closed_version = latest.withField("valido_hasta", date_lit)
    new_version = struct(
        (zeroifnull(latest["version"]) + 1).alias("version"),
        *(incoming[name].alias(name) for name in _TRACKED_COLUMNS),
        date_lit.alias("valido_desde"),
        lit(None).cast(DATE).alias("valido_hasta"),
    )
    changes_df = (
        latest_df.join(incoming_df, "id", "full")
        .filter(~is_unchanged)
        .select(
            "id",
            inline(
                array(
                    when(is_open, closed_version),
                    when(incoming.isNotNull(), new_version),
                )
            ),
        )
        .filter(isnotnull("version"))
    )
    table.upsert(changes_df, label=snapshot_date.isoformat())


def build_change_feed(snapshots_df: DataFrame) -> DataFrame:
    """Return the flight inserts, updates and deletes between consecutive snapshots.

    A single shuffle by flight ID covers all dates, and each flight has at most one row per date.
    """
    date_pairs_df = create_small_df(
        snapshots_df.sparkSession,
        pairwise([*list_snapshot_dates(snapshots_df), None]),
        "fecha_snapshot date, next_snapshot date",
    )
    window = Window.partitionBy("id").orderBy("fecha_snapshot")
    snapshot_date = col("fecha_snapshot")
    next_date = col("next_snapshot")
    values = col("values")
    flights_df = (
        typed_flights(snapshots_df)
        .select("id", snapshot_date, struct(*FLIGHT_ATTRIBUTES).alias("values"))
        .join(broadcast(date_pairs_df), "fecha_snapshot")
        .withColumns(
            {
                "before": when(
                    lag(next_date).over(window) == snapshot_date,
                    lag(values).over(window),
                ),
                "vanishes": ~lead(snapshot_date).over(window).eqNullSafe(next_date),
            }
        )
    )

    def build_event(change_date: Column, old: Column, new: Column) -> Column:
        return struct(
            change_date.alias("fecha_snapshot"), old.alias("old"), new.alias("new")
        )

    upsert_event = build_event(snapshot_date, col("before"), values)
    delete_event = build_event(next_date, when(col("vanishes"), values), lit(None))
    old, new = col("old"), col("new")
    insert_or_delete = when(old.isNull(), "alta").when(new.isNull(), "baja")
    changed_fields = differing_fields(old, new, FLIGHT_ATTRIBUTES)
    return (
        flights_df.select("id", inline(array(upsert_event, delete_event)))
        .filter(~old.eqNullSafe(new))
        .select(
            "id",
            snapshot_date,
            insert_or_delete.otherwise("cambio").alias("operacion"),
            when(insert_or_delete.isNull(), changed_fields).alias("columnas"),
            old["estado"].alias("estado_anterior"),
            new["estado"].alias("estado_nuevo"),
        )
    )


def merge_flight_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge unapplied snapshots into the current-state table, with soft deletes."""
    snapshots_df = read_table(spark, data_dir, "vuelo_lake")
    table = get_current_flights_table(spark, work_dir or new_folder(spark, "merge"))
    for snapshot_date in sorted(
        set(list_snapshot_dates(snapshots_df)) - set(get_applied_dates(table))
    ):
        merge_snapshot(table, get_snapshot(snapshots_df, snapshot_date), snapshot_date)
    return table.read()


def flight_state_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 history of each flight's status, aircraft and scheduled time."""
    snapshots_df = read_table(spark, data_dir, "vuelo_lake")
    table = get_flight_history_table(spark, work_dir or new_folder(spark, "history"))
    for snapshot_date in get_pending_dates(table, list_snapshot_dates(snapshots_df)):
        update_history(table, get_snapshot(snapshots_df, snapshot_date), snapshot_date)
    return table.read()


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes between consecutive snapshots, partitioned by date."""
    return save_result(
        build_change_feed(read_table(spark, data_dir, "vuelo_lake")),
        f"{work_dir or new_folder(spark, 'changes')}/vuelo_cambios",
        partitionBy="fecha_snapshot",
    )
