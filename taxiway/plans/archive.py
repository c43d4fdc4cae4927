"""Raw zone retention: move old snapshots to a compressed archive, where they remain readable."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, zeroifnull

from taxiway.functions.columns import empty_to_null
from taxiway.operators.frames import create_small_df
from taxiway.plans.reconciliation import row_hash
from taxiway.session import map_concurrently
from taxiway.sources.lake import LakeTable, ReconciliationError

logger = logging.getLogger(__name__)

RETENTION_DAYS = 7


def archive_old_snapshots(
    table: LakeTable, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive raw snapshots more than ``retention_days`` before ``as_of`` and describe all dates.

    The snapshot that is current on ``as_of`` is retained regardless of age. A CSV folder is removed
    from the raw zone only after its archived copy has been read back and verified. Like a replaced
    snapshot, it then stays in the lake's ``_reruns`` until the storage lifecycle policy deletes it.
    """
    cutoff = as_of - timedelta(retention_days)
    current_date = table.date_as_of(as_of)
    expired_dates = [
        day for day in table.locations() if day < cutoff and day != current_date
    ]
    map_concurrently(
        table.spark, lambda day: _archive_snapshot(table, day), expired_dates
    )
    return describe_snapshots(table)


def describe_snapshots(table: LakeTable) -> DataFrame:
    """Return each snapshot's location, row count, id range, empty field count and character count.

    The first column is treated as the id. The last two metrics cover the remaining columns.
    """
    lake_locations = table.locations()

    def describe_snapshot(day: date) -> tuple:
        df = table.read(day)
        id_col, *value_cols = df.columns
        metrics = df.agg(
            count("*"),
            *(agg_func(col(id_col).try_cast("bigint")) for agg_func in (F.min, F.max)),
            sum(
                (count_if(empty_to_null(name).isNull()) for name in value_cols), lit(0)
            ),
            sum((zeroifnull(F.sum(length(name))) for name in value_cols), lit(0)),
        )
        return (day, "lago" if day in lake_locations else "archivo", *metrics.first())

    return create_small_df(
        table.spark,
        map_concurrently(table.spark, describe_snapshot, table.dates()),
        "fecha_snapshot date, ubicacion string, filas bigint, id_min bigint, id_max bigint,"
        " campos_vacios bigint, caracteres bigint",
    )


def _archive_snapshot(table: LakeTable, day: date) -> None:
    df = table.read(day)
    expected_fingerprint = _compute_fingerprint(df)

    def verify_fingerprint(archived_df: DataFrame, _: int) -> None:
        if _compute_fingerprint(archived_df) != expected_fingerprint:
            raise ReconciliationError(
                f"{table.name}: the archive of {day} differs from the lake"
            )

    # Skip the write if an interrupted run has already left a valid archive.
    if (
        not table.archive.location(day)
        or _compute_fingerprint(table.archive.read(day)) != expected_fingerprint
    ):
        table.archive.write(df, day, verify=verify_fingerprint)
    table.withdraw(day)
    logger.info("%s: %s -> %s", table.name, day, table.archive.folder(day))


def _compute_fingerprint(df: DataFrame) -> tuple:
    return (df.columns, *df.agg(count("*"), F.sum(row_hash(df))).first())
