"""Read the files delivered for ingestion as numbered raw lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    parse_url,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from taxiway.operators.joins import skew_join
from taxiway.schemas import TABLES
from taxiway.sources.csv_records import (
    has_odd_quotes,
    join_quoted_lines,
    numbered_lines,
    strip_carriage_return,
)
from taxiway.sources.dataset import DELIVERED_LINES
from taxiway.sources.folders import resolve_hadoop_path
from taxiway.sources.scratch import Staged, materialize

# Paths are TABLE/DATE/FILE or TABLE/part-FILE; otherwise the file name gives the table name.
_TABLE_FOLDER_PATTERN = r"([^/]+)/(?:(\d{4}-\d\d-\d\d)/|part-)[^/]+$"
_TABLE_FILENAME_PATTERN = r"([^/]+)\.\w+$"


def read_delivered_lines(
    spark: SparkSession, inbox: str, default_date: date
) -> DataFrame:
    """Read all lines of the ``.csv``, ``.jsonl`` and part files under ``inbox``, with file metadata.

    Returns ``archivo``, ``linea``, ``tabla``, ``fecha_entrega`` and ``texto``. Files outside a
    dated folder get ``default_date`` as their delivery date. Large files are read in parallel,
    with line numbers offset by the line counts of the preceding splits.
    """
    lines = _read_inbox_lines(spark, inbox, default_date)
    return lines.withColumn("texto", strip_carriage_return(col("texto")))


def read_delivered_records(
    spark: SparkSession, inbox: str, default_date: date
) -> DataFrame:
    """Read files like ``read_delivered_lines``, but merge each multiline CSV record into one row.

    Each record is numbered by its first line. An unclosed quote turns the rest of its file into one
    malformed record, flagged by ``malformado``. A long malformed record is returned as ordered
    fragments, so that no text is lost and no single task has to hold all of it.
    """
    lines = _read_inbox_lines(spark, inbox, default_date)
    record_cols = {
        "texto": strip_carriage_return(col("texto")),
        "malformado": lit(False),
    }
    odd_quote_lines = lines.filter(col("tabla").isin(*TABLES) & has_odd_quotes())
    multiline_files = Staged(
        odd_quote_lines.select("archivo").distinct(), count=count("*")
    )
    if not multiline_files.metrics["count"]:
        return lines.withColumns(record_cols)
    single_line_df, multiline_df = (
        skew_join(lines, multiline_files.rows, "archivo", how)
        for how in ("anti", "semi")
    )
    return single_line_df.withColumns(record_cols).unionByName(
        join_quoted_lines(multiline_df)
    )


def _read_inbox_lines(spark: SparkSession, inbox: str, default_date: date) -> DataFrame:
    """Read the inbox files split on line feeds, preserving carriage returns."""
    raw_df = spark.read.text(
        inbox,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="{*.csv,*.jsonl,part-*}",
    )
    with numbered_lines(
        raw_df, **_file_metadata_columns(spark, inbox, default_date)
    ) as lines:
        # Rows stay clustered by source file, so a loader's table filter can skip other tables.
        return materialize(lines.select(*DELIVERED_LINES.names))


def _file_metadata_columns(
    spark: SparkSession, inbox: str, default_date: date
) -> dict[str, Column]:
    """Derive the relative file path, table name and delivery date from the ``path`` column."""
    file_system, inbox_path = resolve_hadoop_path(spark, inbox)
    prefix = file_system.makeQualified(inbox_path).toUri().getRawPath().rstrip("/")
    encoded_path = substr(parse_url("path", lit("PATH")), lit(len(prefix) + 2))
    relative_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    table = when(
        relative_path.rlike(_TABLE_FOLDER_PATTERN),
        regexp_extract(relative_path, _TABLE_FOLDER_PATTERN, 1),
    ).otherwise(regexp_extract(relative_path, _TABLE_FILENAME_PATTERN, 1))
    delivery_date = regexp_extract(relative_path, _TABLE_FOLDER_PATTERN, 2).try_cast(
        "date"
    )
    return {
        "archivo": relative_path,
        "tabla": table,
        "fecha_entrega": coalesce(delivery_date, lit(default_date)),
    }
