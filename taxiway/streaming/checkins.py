"""Streaming jobs for check-ins: fee accrual, counter sessionization, and ticket matching."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from taxiway.functions.times import (
    MINUTE,
    elapsed_micros,
    period_number,
    add_micros,
    utc_date,
)
from taxiway.operators.joins import key_range_filter
from taxiway.reports.fees import FEE_TABLES, with_category, with_fee
from taxiway.schemas import INTEGER
from taxiway.sources.dataset import BYTES_PER_BATCH, stream_table, read_tables_by_name
from taxiway.sources.scratch import Staged, new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.streaming.job import StreamJob
from taxiway.transforms.flights import get_traveled_tickets

SESSION_GAP = 30 * MINUTE


class FeeAccrual(StreamJob):
    """Maintain running fee totals per check-in date and category. Only ``checkins`` is a stream.

    ``tables`` maps the ``FEE_TABLES`` names to static DataFrames. Each micro-batch prunes the
    ticket scan by key range and joins only its matching tickets to flights and passengers. Only
    the totals are persisted.
    """

    _KEY = ("fecha", "id_categoria", "categoria")

    def __init__(
        self, checkins: DataFrame, tables: Mapping[str, DataFrame], work_dir: str
    ):
        checkin_dates = checkins.select(
            "id_ticket", utc_date("fecha_hora").alias("fecha")
        )
        super().__init__(checkin_dates, work_dir)
        self._tables = [tables[name] for name in FEE_TABLES]
        self.totals = StoredTable(
            self.spark,
            f"{work_dir}/tuua_por_dia",
            "fecha date, id_categoria bigint, categoria string, pasajeros bigint,"
            " recaudacion_soles decimal(20,2)",
            self._KEY,
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        tickets, passengers, categories, flights = self._tables
        batch_tickets = tickets.filter(key_range_filter(batch, "id_ticket")).join(
            batch, "id_ticket"
        )
        billed_tickets = with_fee(
            with_category(get_traveled_tickets(batch_tickets, flights), passengers),
            categories,
        )
        accruals = billed_tickets.select(*self._KEY, lit(1), "tarifa")
        totals = (
            self.totals.read(near=batch)
            .union(accruals)
            .groupBy(*self._KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("pasajeros", "recaudacion_soles")
                )
            )
        )
        self.totals.upsert(totals, label)

    def result(self) -> DataFrame:
        return self.totals.read()


class CounterSessions(StreamJob):
    """Sessionize check-ins per counter, splitting on inactivity longer than ``SESSION_GAP``.

    Spark's session windows require a watermark and shuffle all of a counter's rows to one task.
    Instead, check-ins are pre-aggregated into gap-sized time buckets, which cannot contain a
    session boundary. The per-counter merge then handles at most one bucket and one stored session
    per half hour.
    """

    def __init__(self, checkins: DataFrame, work_dir: str):
        super().__init__(
            checkins.select("counter", "fecha_hora", "con_equipaje"), work_dir
        )
        self.sessions = StoredTable(
            self.spark,
            f"{work_dir}/sesiones",
            "counter string, inicio timestamp, fin timestamp, checkins bigint, con_equipaje bigint",
            ["counter", "inicio"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        bucket = period_number("fecha_hora", SESSION_GAP)
        buckets = batch.groupBy("counter", bucket.alias("slot")).agg(
            F.min("fecha_hora").alias("inicio"),
            F.max("fecha_hora").alias("fin"),
            count("*").alias("checkins"),
            count_if("con_equipaje").alias("con_equipaje"),
        )
        time_bounds = buckets.groupBy(col("counter").alias("desk")).agg(
            add_micros(F.min("inicio"), -SESSION_GAP).alias("earliest"),
            add_micros(F.max("fin"), SESSION_GAP).alias("latest"),
        )
        overlaps_bounds = expr(
            "counter = desk AND fin >= earliest AND inicio <= latest"
        )
        candidate_sessions = self.sessions.read().join(
            time_bounds, overlaps_bounds, "semi"
        )
        window = Window.partitionBy("counter").orderBy("inicio")
        previous_end = F.max("fin").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        changed_sessions = (
            buckets.unionByName(candidate_sessions, allowMissingColumns=True)
            .withColumn("starts", elapsed_micros(previous_end, "inicio") > SESSION_GAP)
            .withColumn("session", count_if("starts").over(window))
            .groupBy("counter", "session")
            .agg(
                F.min("inicio").alias("inicio"),
                F.max("fin").alias("fin"),
                F.sum("checkins").alias("checkins"),
                F.sum("con_equipaje").alias("con_equipaje"),
                count("slot").alias("new_slots"),
                collect_list(when(isnull("slot"), col("inicio"))).alias("absorbed"),
            )
            .filter(col("new_slots") > 0)
        )
        with Staged(changed_sessions) as staged_sessions:
            superseded_keys = staged_sessions.select(
                "counter", explode("absorbed").alias("inicio")
            )
            self.sessions.upsert(staged_sessions, label, retire=superseded_keys)

    def result(self) -> DataFrame:
        return self.sessions.read()


class TicketCheckinMatch(StreamJob):
    """Join tickets to their check-ins, regardless of arrival order or delay.

    A stream-stream join without a watermark would accumulate unbounded state. A ticket has at most
    one check-in, so this job buffers each row only until it is matched.
    """

    def __init__(self, tickets: DataFrame, checkins: DataFrame, work_dir: str):
        tickets = tickets.select(
            "id_ticket", "id_vuelo", "id_persona", "estado_boarding", "fecha_emision"
        )
        checkins = checkins.select("id_ticket", "fecha_hora", "counter")
        self._ticket_columns = tickets.columns
        self._checkin_columns = checkins.columns
        events = tickets.unionByName(checkins, allowMissingColumns=True)
        super().__init__(events, work_dir)
        pair_schema = StructType(list(events.drop("fecha_emision").schema))
        self.pairs = StoredTable(
            self.spark,
            f"{work_dir}/pares",
            pair_schema.add("dias_desde_emision", INTEGER),
        )
        self.waiting = StoredTable(
            self.spark, f"{work_dir}/en_espera", events.schema, ["id_ticket"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        has_ticket = isnotnull("fecha_emision")
        has_checkin = isnotnull("fecha_hora")
        buffered_matches = self.waiting.read(near=batch).join(
            batch, "id_ticket", "semi"
        )
        events = batch.unionByName(buffered_matches)
        tickets = events.filter(has_ticket).select(*self._ticket_columns)
        checkins = events.filter(has_checkin).select(*self._checkin_columns)
        lead_days = date_diff(utc_date("fecha_hora"), "fecha_emision")
        with Staged(tickets.join(checkins, "id_ticket", "full")) as joined:
            pairs = joined.filter(has_ticket & has_checkin).withColumn(
                "dias_desde_emision", lead_days
            )
            # Update the buffer last, because a retried batch relies on it to find its matches.
            self.pairs.append(pairs, label)
            self.waiting.upsert(
                joined.filter(has_ticket != has_checkin), label, retire=buffered_matches
            )

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_fee_accrual(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Aggregate airport fee revenue per day and category from the check-in stream."""
    tables = read_tables_by_name(spark, data_dir, *FEE_TABLES)
    checkins = stream_table(spark, data_dir, "checkin", batch_bytes)
    return FeeAccrual(
        checkins, tables, work_dir or new_folder(spark, "stream")
    ).catch_up()


def stream_counter_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Sessionize the check-in stream and return each counter's activity sessions."""
    checkins = stream_table(spark, data_dir, "checkin", batch_bytes)
    return CounterSessions(checkins, work_dir or new_folder(spark, "stream")).catch_up()


def stream_ticket_checkin_match(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Join the ticket and check-in streams and return the checked-in passengers."""
    tickets = stream_table(spark, data_dir, "ticket", batch_bytes)
    checkins = stream_table(spark, data_dir, "checkin", batch_bytes)
    return TicketCheckinMatch(
        tickets, checkins, work_dir or new_folder(spark, "stream")
    ).catch_up()
