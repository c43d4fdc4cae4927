"""Data quality checks on delivered files. Each parses all CSV tables' lines in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    get,
    isnull,
    length,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    split,
    struct,
    when,
)

from taxiway.functions.columns import first_match, regexp_full_match, map_value
from taxiway.functions.csv_text import INTEGER_PATTERN, unquote
from taxiway.operators.frames import union_all
from taxiway.schemas import COLLECTIONS, Field, Table
from taxiway.sources.dataset import read_table
from taxiway.sources.folders import save_result
from taxiway.sources.scratch import materialize, new_folder
from taxiway.transforms.deliveries import (
    DELIVERED_TABLES,
    DELIVERY_ORDER,
    QUARANTINE_COLUMNS,
    WHOLE_ROW,
    RejectReason,
    validate_lines,
    get_field_errors,
    get_reject_reason,
    map_fields,
    with_csv_fields,
)

# A column is numeric if at least this percentage of its values are.
NUMERIC_PERCENT = 95


def count_violations(
    lines: DataFrame, tables: Sequence[Table] = DELIVERED_TABLES
) -> DataFrame:
    """Count the invalid lines, and the files containing them, per table, column and rule.

    Every valid line is first counted as a duplicate key, and then each key's first occurrence is
    subtracted. This counts duplicates without ranking the lines within each key.
    """
    validated_lines = materialize(
        with_csv_fields(lines, tables).select(
            "tabla",
            "fecha_entrega",
            "archivo",
            array_join(get_field_errors(tables), ",", "").alias("faults"),
            concat_ws(",", map_fields(tables, _normalize_key_part)).alias("key"),
        )
    )
    is_valid = btrim("faults", lit(",")) == ""
    line_counts = validated_lines.groupBy("tabla", "archivo", "faults").agg(
        count("*").alias("lines")
    )
    first_occurrence_adjustments = (
        validated_lines.filter(is_valid)
        .groupBy("key", "tabla")
        .agg(F.min(struct("fecha_entrega", "archivo", "faults")).alias("first"))
        .groupBy("tabla", "first.archivo", "first.faults")
        .agg((-count("*")).alias("lines"))
    )

    def row_level_violation(reason: RejectReason) -> Column:
        return create_map(lit(WHOLE_ROW), lit(reason.value))

    column_names = map_value(
        "tabla", {table.name: lit(table.columns) for table in tables}
    )
    violations_by_column = first_match(
        [
            (isnull("faults"), row_level_violation(RejectReason.FORMAT)),
            (is_valid, row_level_violation(RejectReason.KEY)),
        ],
        default=map_from_arrays(column_names, split("faults", ",")),
    )
    return (
        line_counts.unionByName(first_occurrence_adjustments)
        .select(
            "tabla",
            "archivo",
            "lines",
            explode(violations_by_column).alias("columna", "regla"),
        )
        .filter(col("regla") != "")
        .groupBy("tabla", "columna", "regla", "archivo")
        .agg(F.sum("lines").alias("lines"))
        .filter(col("lines") > 0)
        .groupBy("tabla", "columna", "regla")
        .agg(F.sum("lines").alias("violaciones"), count("*").alias("archivos"))
    )


def _normalize_key_part(text: Column, field: Field) -> Column:
    """Normalize a key field so 007 equals 7, appending its length to avoid key collisions."""
    value = text.try_cast(field.type).cast("string")
    return concat(value, lit(":"), length(value)) if field.key else lit(None)


def with_rejection_reasons(
    lines: DataFrame, tables: Sequence[Table] = DELIVERED_TABLES
) -> DataFrame:
    """Return every table and collection data line with its rejection reason in ``motivo``."""
    records = with_csv_fields(lines, tables).withColumn(
        "faults", get_field_errors(tables)
    )
    validated_dfs = [
        records.withColumn("motivo", get_reject_reason(col("faults"))),
        *(validate_lines(lines, collection) for collection in COLLECTIONS.values()),
    ]
    return union_all(df.select(*QUARANTINE_COLUMNS) for df in validated_dfs)


def infer_schemas(
    lines: DataFrame, tables: Sequence[Table] = DELIVERED_TABLES
) -> DataFrame:
    """Infer the name, type and value counts of each field position from all well-formed lines."""
    value = coalesce(unquote(col("field")), lit(""))
    profile = (
        with_csv_fields(lines, tables)
        .select("tabla", posexplode("campos").alias("index", "field"))
        .groupBy("tabla", "index")
        .agg(
            count_if(value != "").alias("valores"),
            count_if(value == "").alias("vacios"),
            count_if(regexp_full_match(value, INTEGER_PATTERN)).alias("enteros"),
            count_if(regexp_full_match(value, INTEGER_PATTERN + r"(?:\.\d+)?")).alias(
                "numeros"
            ),
            F.max(length(value)).alias("longitud_max"),
        )
    )
    headers = (
        lines.filter(
            (col("linea") == 1) & col("tabla").isin([table.name for table in tables])
        )
        .groupBy("tabla")
        .agg(min_by("texto", struct(*DELIVERY_ORDER)).alias("header"))
    )

    def meets_threshold(count_col: str) -> Column:
        return (col(count_col) > 0) & (
            col(count_col) * 100 >= col("valores") * NUMERIC_PERCENT
        )

    inferred_type = first_match(
        [
            (meets_threshold("enteros"), "bigint"),
            (meets_threshold("numeros"), "double"),
        ],
        "string",
    )
    return profile.join(headers, "tabla", "left").select(
        "tabla",
        (col("index") + 1).alias("posicion"),
        get(split("header", ","), "index").alias("columna"),
        inferred_type.alias("tipo"),
        *profile.columns[2:],
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type, length, not-null and key constraint violations in the delivered CSV files."""
    return count_violations(read_table(spark, data_dir, "archivo_linea"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Partition accepted and rejected lines in a single write, and return the rejected ones."""
    lines = with_rejection_reasons(read_table(spark, data_dir, "archivo_linea"))
    destination = when(isnull("motivo"), "aceptada").otherwise("cuarentena")
    saved_lines = save_result(
        lines.withColumn("destino", destination),
        f"{work_dir or new_folder(spark, 'screening')}/lineas",
        partitionBy="destino",
    )
    return saved_lines.filter(col("destino") == "cuarentena").drop("destino")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the delivered CSV files, as a catalog crawler would."""
    return infer_schemas(read_table(spark, data_dir, "archivo_linea"))
