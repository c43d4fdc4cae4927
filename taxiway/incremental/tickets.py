"""Incrementally update the ticket table and its fee revenue from delivered files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from taxiway.functions.numbers import to_amount
from taxiway.incremental.progress import (
    BASE_LABEL,
    get_lineage_table,
    get_quarantine_table,
    with_empty_lineage,
    select_rows_to_upsert,
)
from taxiway.operators.frames import (
    collect_distinct_dates,
    last_per_key,
    create_small_df,
)
from taxiway.reports.fees import (
    FEE_TABLES,
    select_fee_categories,
    get_billable_ticket_categories,
    with_category,
)
from taxiway.schemas import TABLES
from taxiway.session import run_concurrently
from taxiway.sources.dataset import read_table, read_tables
from taxiway.sources.scratch import Staged, new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.deliveries import (
    LINE_KEY,
    select_accepted,
    validate_lines,
    parse_valid_rows,
    select_rejected,
)
from taxiway.transforms.flights import get_traveled_tickets

TICKETS = TABLES["ticket"]


def upsert_tickets(base_df: DataFrame, lines: DataFrame, work_dir: str) -> DataFrame:
    """Upsert delivered lines into the ticket table, initialized from ``base_df``, and return it.

    The latest valid line for each ticket is kept, and invalid lines are quarantined.
    """
    spark = base_df.sparkSession
    table = get_lineage_table(spark, work_dir, TICKETS)
    with Staged(validate_lines(lines, TICKETS)) as validated_df:
        run_concurrently(
            spark,
            lambda: table.replace(with_empty_lineage(base_df), label=BASE_LABEL),
            lambda: get_quarantine_table(spark, work_dir).upsert(
                select_rejected(validated_df)
            ),
        )
        table.upsert(
            select_rows_to_upsert(table, select_accepted(validated_df), last_wins=True)
        )
    return table.read()


def with_change_type(stored_df: DataFrame, base_df: DataFrame) -> DataFrame:
    """Mark each stored ticket as inserted, updated or unchanged relative to ``base_df``.

    Only rows that came from a delivery are joined against the base table.
    """
    values = struct(*TICKETS.columns)
    original = col("original")
    change_type = when(original.isNull(), "insertado").when(
        original != values, "actualizado"
    )
    delivered_df = (
        stored_df.filter(isnotnull("archivo"))
        .join(
            base_df.select("id_ticket", values.alias("original")), "id_ticket", "left"
        )
        .select(*TICKETS.columns, change_type.alias("accion"))
    )
    unchanged_df = stored_df.filter(isnull("archivo")).select(*TICKETS.columns)
    tickets = delivered_df.unionByName(unchanged_df, allowMissingColumns=True)
    return tickets.fillna({"accion": "sin_cambio"})


class FeeLedger:
    """Fee totals per delivery date, maintained incrementally without recounting all tickets.

    ``charges`` stores each ticket's fee category at the initial load and on every date it was
    delivered, or null if it was not billable at the time. ``files`` tracks the processed files.
    If a file arrives late or grows, its date is reprocessed and the totals from that date onward
    are recomputed from the charges. ``files`` is written last, and all earlier steps are
    idempotent.
    """

    def __init__(self, work_dir: str, categories: DataFrame):
        self._spark = categories.sparkSession
        self._categories = select_fee_categories(categories)

        def get_date_keyed_table(name: str, columns: str) -> StoredTable:
            schema = f"fecha_entrega date, {columns}"
            return StoredTable(
                self._spark, f"{work_dir}/{name}", schema, ["fecha_entrega"]
            )

        self.files = get_date_keyed_table("archivos", "archivo string, lineas bigint")
        self.charges = get_date_keyed_table(
            "cargos", "id_ticket bigint, id_categoria bigint"
        )
        self.totals = get_date_keyed_table(
            "totales",
            "id_categoria bigint, pasajeros bigint, recaudacion_soles decimal(20,2),"
            " cambio_pasajeros bigint",
        )

    def open(self, charges: DataFrame) -> None:
        """Initialize the ledger with the baseline charges and totals, which have a null date."""
        self.charges.replace(with_empty_lineage(charges), label=BASE_LABEL)
        counts = self.charges.read().groupBy("fecha_entrega", "id_categoria").count()
        baseline = counts.withColumns(
            dict.fromkeys(["pasajeros", "cambio_pasajeros"], col("count"))
        )
        self.totals.replace(self._priced(baseline), label=BASE_LABEL)

    def changed_dates(self, files: DataFrame) -> list[date]:
        """Return the dates that have a new file or a file whose line count has changed."""
        return collect_distinct_dates(
            files.subtract(self.files.read()), "fecha_entrega"
        )

    def apply(self, dates: list[date], charges: DataFrame, files: DataFrame) -> None:
        """Replace the charges for ``dates`` and recompute the totals from the first date onward."""
        dates_df = create_small_df(self._spark, zip(dates), "fecha_entrega date")
        self.charges.upsert(charges, retire=dates_df)
        with Staged(self._movements(dates[0])) as deltas:
            self.totals.upsert(self._totals_from(dates[0], deltas), retire=dates_df)
        self.files.upsert(
            files.filter(col("fecha_entrega").isin(dates)), retire=dates_df
        )

    def _movements(self, start_date: date) -> DataFrame:
        """Return the net ticket change per date and category: new charges minus reversed ones."""
        in_range = col("fecha_entrega") >= lit(start_date)
        charges = self.charges.read()
        ticket_window = Window.partitionBy("id_ticket").orderBy("fecha_entrega")
        categories = array(col("id_categoria"), lag("id_categoria").over(ticket_window))
        return (
            charges.join(charges.filter(in_range), "id_ticket", "semi")
            .select("fecha_entrega", categories.alias("categories"))
            .filter(in_range)
            .select(
                "fecha_entrega",
                posexplode("categories").alias("withdrawn", "id_categoria"),
            )
            .groupBy("fecha_entrega", "id_categoria")
            .agg(F.sum(1 - 2 * col("withdrawn")).alias("cambio_pasajeros"))
        )

    def _totals_from(self, start_date: date, deltas: DataFrame) -> DataFrame:
        day = col("fecha_entrega")
        prior_totals = self.totals.read().filter(day.isNull() | (day < lit(start_date)))
        opening_totals = last_per_key(prior_totals, ["id_categoria"], ["fecha_entrega"])
        dates = lit(collect_distinct_dates(deltas, "fecha_entrega")).cast("array<date>")
        running_delta = F.sum("cambio_pasajeros").over(
            Window.partitionBy("id_categoria").orderBy(day)
        )
        return self._priced(
            self._categories.select(
                "id_categoria", explode(dates).alias("fecha_entrega")
            )
            .join(deltas, ["fecha_entrega", "id_categoria"], "left")
            .join(
                opening_totals.select("id_categoria", "pasajeros"),
                "id_categoria",
                "left",
            )
            .fillna(0, ["pasajeros", "cambio_pasajeros"])
            .withColumn("pasajeros", col("pasajeros") + running_delta)
        )

    def _priced(self, counts: DataFrame) -> DataFrame:
        revenue = to_amount(col("pasajeros") * col("tarifa"))
        counts_with_fees = counts.join(self._categories, "id_categoria")
        return counts_with_fees.withColumn("recaudacion_soles", revenue)


def update_fee_revenue(
    tickets: DataFrame,
    passengers: DataFrame,
    categories: DataFrame,
    flights: DataFrame,
    lines: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Apply the new files in ``lines`` to the stored fee totals and return totals for all dates.

    ``lines`` may omit fully processed dates, but must include every file for each date it contains.
    """
    ledger = FeeLedger(work_dir, categories)
    files = (
        lines.filter(col("tabla") == TICKETS.name)
        .groupBy("fecha_entrega", "archivo")
        .count()
    )
    with Staged(files.withColumnRenamed("count", "lineas")) as delivered_files:
        _, changed_dates = run_concurrently(
            tickets.sparkSession,
            lambda: ledger.open(
                get_billable_ticket_categories(tickets, passengers, flights)
            ),
            lambda: ledger.changed_dates(delivered_files),
        )
        if changed_dates:
            key = ["fecha_entrega", "id_ticket"]
            parsed_df = parse_valid_rows(
                lines.filter(col("fecha_entrega").isin(changed_dates)), TICKETS
            )
            with Staged(last_per_key(parsed_df, key, LINE_KEY)) as changed_df:
                billable_df = with_category(
                    get_traveled_tickets(changed_df, flights), passengers
                )
                charges = changed_df.select(*key).join(billable_df, key, "left")
                ledger.apply(changed_dates, charges, delivered_files)
    return ledger.totals.read().filter(isnotnull("fecha_entrega"))


def upsert_ticket_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed tickets from delivered files; return each with its change type."""
    base_df, lines = read_tables(spark, data_dir, "ticket", "archivo_linea")
    return with_change_type(
        upsert_tickets(base_df, lines, work_dir or new_folder(spark, "tickets")),
        base_df,
    )


def incremental_fee_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return fee revenue per category after each daily ticket delivery."""
    return update_fee_revenue(
        *read_tables(spark, data_dir, *FEE_TABLES),
        read_table(spark, data_dir, "archivo_linea"),
        work_dir or new_folder(spark, "fees"),
    )
