"""Revenue from the airport-use fee.

The fee is due once per ticket that is checked in or boarded on a flight that is not cancelled. It
depends on the passenger's migratory category, not on the ticket's price.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    equal_null,
    get,
    isnull,
    lag,
    substring,
    trunc,
)

from taxiway.functions.numbers import to_amount, percentage
from taxiway.functions.times import utc_date
from taxiway.operators.joins import skew_join
from taxiway.operators.subtotals import with_subtotals
from taxiway.sources.dataset import read_tables
from taxiway.transforms.flights import get_traveled_tickets

FEE_TABLES = ("ticket", "pasajero", "categoria_migratoria", "vuelo")


def select_fee_categories(categories: DataFrame) -> DataFrame:
    """Select the categories as ``id_categoria``, ``categoria`` and ``tarifa``."""
    return categories.select(
        col("id").alias("id_categoria"), col("nombre").alias("categoria"), "tarifa"
    )


def with_category(
    df: DataFrame, passengers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the passenger's ``id_categoria`` by joining on ``id_persona``."""
    return skew_join(
        df, passengers.select("id_persona", "id_categoria"), "id_persona", how
    )


def with_fee(df: DataFrame, categories: DataFrame, how: str = "inner") -> DataFrame:
    """Add the category name and fee by joining on ``id_categoria``."""
    return skew_join(df, select_fee_categories(categories), "id_categoria", how)


def get_billable_ticket_categories(
    tickets: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return ``id_ticket`` and ``id_categoria`` for the tickets on which the fee is due."""
    return with_category(get_traveled_tickets(tickets, flights), passengers).select(
        "id_ticket", "id_categoria"
    )


def fee_revenue_report(
    tickets: DataFrame, passengers: DataFrame, categories: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute revenue and its share per category, largest first. ``pasajeros`` counts tickets."""
    return fee_revenue_by_category_id(tickets, passengers, categories, flights).drop(
        "id_categoria"
    )


def fee_revenue_by_category_id(
    tickets: DataFrame, passengers: DataFrame, categories: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute ``fee_revenue_report`` with ``id_categoria``, since categories may share a name.

    Tickets are pre-aggregated per person so that group accounts do not skew the passenger join.
    """
    per_person = (
        get_traveled_tickets(tickets, flights)
        .groupBy("id_persona")
        .agg(count("*").alias("tickets"))
    )
    per_category = (
        per_person.join(passengers, "id_persona")
        .groupBy("id_categoria")
        .agg(F.sum("tickets").alias("pasajeros"))
    )
    revenue = to_amount(col("pasajeros") * col("tarifa"))
    # An unpartitioned window is safe here because there is only one row per fee category.
    global_window = Window.partitionBy()
    return (
        per_category.join(select_fee_categories(categories), "id_categoria")
        .select(
            "id_categoria",
            "categoria",
            col("tarifa").alias("tarifa_tuua_soles"),
            "pasajeros",
            revenue.alias("recaudacion_soles"),
            percentage(revenue, F.sum(revenue).over(global_window)).alias("share_pct"),
        )
        .orderBy(desc("recaudacion_soles"), "categoria")
    )


def billing_report(
    tickets: DataFrame, passengers: DataFrame, categories: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute tickets, distinct people and revenue by airline, month and category, with subtotals.

    Distinct counts are not additive, and a rollup would shuffle every person once per level.
    Flagging each person's first row, overall and per airline, turns them into sums after a single
    shuffle.
    """
    month = trunc(utc_date("hora_programada"), "month").alias("month")
    per_person = (
        get_traveled_tickets(tickets, flights, "ruc_aerolinea", month)
        .groupBy("id_persona", "ruc_aerolinea", "month")
        .agg(count("*").alias("tickets"))
        .join(passengers, "id_persona")
    )
    person_window = Window.partitionBy("id_persona").orderBy("ruc_aerolinea", "month")
    monthly_counts = (
        per_person.withColumn("previous", lag("ruc_aerolinea").over(person_window))
        .groupBy("ruc_aerolinea", "month", "id_categoria")
        .agg(
            F.sum("tickets").alias("tickets"),
            count("*").alias("people"),
            count_if(~equal_null("previous", "ruc_aerolinea")).alias("new_to_airline"),
            count_if(isnull("previous")).alias("new"),
        )
        .withColumn("mes", substring(col("month").cast("string"), 1, 7))
    )
    rollup = with_subtotals(
        with_fee(monthly_counts, categories),
        ["ruc_aerolinea", "mes", "categoria"],
        pasajeros=F.sum("tickets"),
        personas=array(*map(F.sum, ["new", "new_to_airline", "people", "people"])),
        recaudacion_soles=to_amount(F.sum(col("tickets") * col("tarifa"))),
    )
    return rollup.withColumn("personas", get("personas", "nivel"))


def fee_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airport-fee revenue and its share for each migratory category."""
    return fee_revenue_report(*read_tables(spark, data_dir, *FEE_TABLES))


def fee_billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airport-fee revenue by airline, month and category, with subtotals, for billing."""
    return billing_report(*read_tables(spark, data_dir, *FEE_TABLES))
