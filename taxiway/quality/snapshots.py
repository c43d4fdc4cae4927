"""Checks on the lake's flight snapshots: source reconciliation and profiling across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)

from taxiway.functions.columns import differing_fields
from taxiway.functions.numbers import distinct_sketch
from taxiway.sources.dataset import read_table, read_tables
from taxiway.transforms.conform import (
    FLIGHT_ATTRIBUTES,
    get_latest_snapshot,
    typed_flights,
)


def reconcile_flights(source: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return flights missing from either side, and mismatched ones with their differing columns."""

    def pack_attributes(flights: DataFrame, struct_name: str) -> DataFrame:
        return typed_flights(flights).select(
            "id", struct(*FLIGHT_ATTRIBUTES).alias(struct_name)
        )

    source_row = col("source")
    lake_row = col("lake")
    missing_status = when(lake_row.isNull(), "solo_fuente").when(
        source_row.isNull(), "solo_lago"
    )
    mismatched_columns = differing_fields(source_row, lake_row, FLIGHT_ATTRIBUTES)
    return (
        pack_attributes(source, "source")
        .join(pack_attributes(snapshot, "lake"), "id", "full")
        .filter(~source_row.eqNullSafe(lake_row))
        .select(
            "id",
            missing_status.otherwise("distinto").alias("resultado"),
            when(missing_status.isNull(), mismatched_columns).alias("columnas"),
        )
    )


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Count rows, nulls, empty strings and approximate distinct values per group and column.

    All columns other than ``group_col`` are profiled in one aggregation, and only its small result
    is unpivoted.
    """

    def profile_column(name: str) -> Column:
        text = col(name).cast("string")
        return struct(
            lit(name).alias("columna"),
            count("*").alias("filas"),
            count_if(text.isNull()).alias("nulos"),
            count_if(text == "").alias("vacios"),
            hll_sketch_estimate(distinct_sketch(when(text != "", text))).alias(
                "distintos"
            ),
        )

    profiles = array(
        *(profile_column(name) for name in df.columns if name != group_col)
    )
    return (
        df.groupBy(group_col)
        .agg(profiles.alias("profiles"))
        .select(group_col, inline("profiles"))
    )


def lake_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the source flight table and the latest lake snapshot."""
    flights, snapshots = read_tables(spark, data_dir, "vuelo", "vuelo_lake")
    return reconcile_flights(flights, get_latest_snapshot(snapshots))


def approx_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every flight snapshot to detect schema drift and missing data."""
    return profile_columns(read_table(spark, data_dir, "vuelo_lake"), "fecha_snapshot")
