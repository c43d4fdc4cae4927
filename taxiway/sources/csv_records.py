"""Parallel reader for a single large CSV file whose quoted fields may contain line breaks.

A file can be split at any line feed, and a line starts inside a quoted field exactly when an odd
number of quotes precedes it. Lines are therefore grouped into blocks, per-block quote counts give
each block's starting state, and the blocks assemble their lines into records in parallel. Only
records that cross a block boundary, at most two per block, need an extra merge step.
"""

import csv
import io
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    get,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from taxiway.functions.csv_text import has_valid_quoting, split_fields, unquote
from taxiway.operators.frames import evaluate_once
from taxiway.operators.joins import skew_join
from taxiway.sources.folders import read_bytes, get_folder_size
from taxiway.sources.scratch import Staged, materialize

LINES_PER_BLOCK = 4096
MAX_HEADER_BYTES = 1 << 16

# Malformed records above this size stay fragmented. Well-formed records are always merged.
MAX_MALFORMED_BYTES = 1 << 20

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


class MalformedFileError(ValueError):
    """A file cannot be parsed as CSV."""


@dataclass(frozen=True)
class CsvFile:
    """A CSV file parsed into string columns.

    If ``presumed`` is set, one record per line was assumed rather than verified by a scan.
    """

    rows: DataFrame
    count_with_header: Callable[[], int]
    presumed: bool = False

    @cached_property
    def records(self) -> int:
        """The number of data records, counted before parsing."""
        return self.count_with_header() - 1


def read_split_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    presume: bool = False,
) -> CsvFile:
    """Read a single CSV file of any size in parallel. Records end in LF or CRLF.

    Column names come from the header, which must match ``columns`` if given. Unquoted empty fields
    are null, and blank lines are skipped unless there is only one column. An unclosed quote fails
    immediately, and any other malformed record fails when it is read; both errors name the file.

    Files without multiline records need no shuffle; other files are shuffled once. Detecting
    multiline records takes an extra scan, unless one appears at the start of the file.

    ``presume`` also skips that scan if the start of the file has no quotes. Any multiline record
    then fails as malformed, and ``records`` blocks until ``rows`` has been read.
    """
    start = read_bytes(spark, path, MAX_HEADER_BYTES)
    header = _parse_header(start, path)
    if columns is not None and header != list(columns):
        raise MalformedFileError(
            f"{path} has the columns {header}, not {list(columns)}"
        )
    lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "texto")
    is_data = lit(len(header) == 1) | ~col("texto").isin("", "\r")
    if presume and b'"' not in start:
        size = get_folder_size(spark, path) - (
            len(BOM_UTF8) if start.startswith(BOM_UTF8) else 0
        )
        lines, get_count = _observe_data_line_count(lines, is_data, size)
        parsed_df = _fields(
            _extract_single_line_records(lines).filter(is_data), header, path
        )
        return CsvFile(parsed_df, get_count, presumed=True)

    has_multiline = any(line.count(b'"') % 2 for line in start.split(b"\n")[:-1])
    if not has_multiline:
        has_multiline, count = lines.agg(
            count_if(has_odd_quotes()), count_if(is_data)
        ).first()
    if has_multiline:
        with numbered_lines(lines) as numbered_df:
            records = join_quoted_lines(numbered_df)
        first_malformed_line = F.min(when(col("malformado"), col("linea")))
        line, count = records.agg(first_malformed_line, count_if(is_data)).first()
        if line:
            raise MalformedFileError(
                f"{path}, line {line}: a quote is misplaced or never closed"
            )
        records = records.filter(col("linea") != 1)
    else:
        records = _extract_single_line_records(lines)
    return CsvFile(_fields(records.filter(is_data), header, path), lambda: count)


@contextmanager
def numbered_lines(files: DataFrame, **of_path: Column) -> Iterator[DataFrame]:
    """Yield a text scan as ``path``, ``linea`` (1-based line number) and ``texto``.

    The result is valid only inside the ``with`` block. ``of_path`` adds columns derived from the
    path. The scan is materialized first, since Spark may split files differently each time it
    plans a scan.
    """
    unnumbered_df = files.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        files[0].alias("texto"),
    )
    with Staged(unnumbered_df) as lines, Staged(
        _compute_split_offsets(lines).withColumns(of_path)
    ) as splits:
        line_number = (col("position") + col("shift")).alias("linea")
        yield skew_join(lines, splits, ["path", "split"]).select(
            "path", line_number, "texto", *of_path
        )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge numbered lines into CSV records, each numbered by its first line.

    All columns except ``linea`` and ``texto`` must be non-null file-level metadata. The added
    ``malformado`` column flags a record whose first line ends inside a quoted field and which then
    has a misplaced or unclosed quote. This is detected before its lines are fully merged, so a long
    malformed record, such as everything after a stray quote, is returned as several rows. Joining
    them with line feeds in ``linea`` order reconstructs its text.
    """
    file_cols = lines.drop("linea", "texto").columns
    fragments = materialize(_build_record_fragments(lines, file_cols))
    is_complete = col("begins") & ~col("open")
    cross_block_df = _merge_fragments_across_blocks(
        fragments.filter(~is_complete), file_cols
    )
    text = when(col("open"), col("texto")).otherwise(
        strip_carriage_return(col("texto"))
    )
    return (
        materialize(cross_block_df)
        .unionByName(fragments.filter(is_complete).select(*cross_block_df.columns))
        .withColumn("texto", text)
        .select(*lines.columns, "malformado")
    )


def has_odd_quotes() -> Column:
    """Return whether ``texto`` has an odd quote count, so opens or closes a multiline field."""
    return (octet_length("texto") - octet_length(replace("texto", lit('"')))) % 2 == 1


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _parse_header(start: bytes, path: str) -> list[str]:
    text = start.decode("utf-8-sig", "replace")
    try:
        names = next(csv.reader(io.StringIO(text, newline="\n"), strict=True), [])
    except csv.Error as error:
        raise MalformedFileError(f"{path}, header: {error}") from error
    if (
        not names
        or not all(names)
        or len({name.lower() for name in names}) < len(names)
    ):
        raise MalformedFileError(f"{path} needs a header of distinct names")
    return names


def _observe_data_line_count(
    lines: DataFrame, is_data: Column, size: int
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed lines and a callable that gives the data line count after they are read.

    A partial scan would undercount and hide the missing rows, so the observed count is used only
    if the scan covered all ``size`` bytes. Otherwise the lines are counted again.
    """
    observation = Observation()
    line_bytes = octet_length("texto") + 1

    def get_count() -> int:
        return (
            observation.get["data"]
            if observation.get["bytes"] >= size
            else lines.filter(is_data).count()
        )

    metrics = count_if(is_data).alias("data"), zeroifnull(F.sum(line_bytes)).alias(
        "bytes"
    )
    return lines.observe(observation, *metrics), get_count


def _extract_single_line_records(lines: DataFrame) -> DataFrame:
    """Drop the header from a text scan and strip the line terminators."""
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    return lines.select(
        strip_carriage_return(col("texto")).alias("texto"),
        (is_first_in_partition & (col("_metadata.file_block_start") == 0)).alias(
            "is_header"
        ),
    ).filter(~col("is_header"))


def _fields(records: DataFrame, header: list[str], path: str) -> DataFrame:
    split_df = records.select("texto", split_fields(col("texto")).alias("fields"))
    error_message = concat(
        lit(f"{path} has a malformed record: "), left("texto", lit(200))
    )
    valid_fields = when(F.size("fields") == len(header), col("fields"))
    fields_df = evaluate_once(
        split_df, fields=coalesce(valid_fields, raise_error(error_message))
    )
    return fields_df.select(
        *(unquote(get("fields", i)) for i in range(len(header)))
    ).toDF(*header)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset that converts each file split's row positions to line numbers."""
    lines_before = F.sum("size").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("size")
    return (
        lines.groupBy("path", "split")
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select("path", "split", (lines_before - col("first") + 1).alias("shift"))
    )


def _build_record_fragments(lines: DataFrame, file_cols: list[str]) -> DataFrame:
    """Group lines into one fragment per record and block.

    ``begins`` marks fragments that start a record, and ``open`` those that end inside quotes.
    """
    blocks = lines.withColumns(
        {
            "block": floor(col("linea") / LINES_PER_BLOCK),
            "odd": has_odd_quotes().cast("int"),
        }
    )
    prior_odd_count = F.sum("odd").over(
        Window.partitionBy(*file_cols).orderBy("block")
    ) - col("odd")
    block_start_states = (
        blocks.groupBy(*file_cols, "block")
        .agg(F.sum("odd").alias("odd"))
        .select(*file_cols, "block", prior_odd_count.alias("earlier"))
    )
    block_window = Window.partitionBy(*file_cols, "block").orderBy("linea")
    running_odd_count = col("earlier") + F.sum("odd").over(block_window)
    starts_record = col("begins")
    is_open = col("open")
    balanced_text = concat_ws(
        "", when(~starts_record, '"'), "texto", when(is_open, '"')
    )
    is_misquoted = (is_open | ~starts_record) & ~has_valid_quoting(
        strip_carriage_return(balanced_text)
    )
    return (
        skew_join(blocks, materialize(block_start_states), [*file_cols, "block"])
        .withColumns(
            {
                "begins": (running_odd_count - col("odd")) % 2 == 0,
                "open": running_odd_count % 2 == 1,
            }
        )
        .withColumn(
            "record", F.max(when(starts_record, col("linea"))).over(block_window)
        )
        .groupBy(*file_cols, "block", "record")
        .agg(
            *_fragment_merge_aggregates(),
            bool_or(starts_record).alias("begins"),
            bool_or(is_misquoted).alias("malformado"),
        )
        .withColumn("size", octet_length("texto"))
        .drop("block", "record")
    )


def _merge_fragments_across_blocks(
    fragments: DataFrame, file_cols: list[str]
) -> DataFrame:
    """Merge fragments that cross block boundaries, assigning groups without reading their text."""
    file_window = Window.partitionBy(*file_cols).orderBy("linea")
    record_start = F.max(when(col("begins"), col("linea"))).over(file_window)
    record_window = Window.partitionBy(*file_cols, "record")
    is_malformed = bool_or("malformado").over(record_window) | bool_and("open").over(
        record_window
    )
    skip_merge = is_malformed & (
        F.sum("size").over(record_window) > MAX_MALFORMED_BYTES
    )
    merge_groups = fragments.withColumn("record", record_start).select(
        *file_cols,
        "linea",
        when(skip_merge, col("linea")).otherwise(col("record")).alias("piece"),
        is_malformed.alias("malformado"),
    )
    return (
        skew_join(fragments.drop("malformado"), merge_groups, [*file_cols, "linea"])
        .groupBy(*file_cols, "piece", "malformado")
        .agg(*_fragment_merge_aggregates())
        .drop("piece")
    )


def _fragment_merge_aggregates() -> list[Column]:
    sorted_lines = sort_array(collect_list(struct("linea", "texto")))
    return [
        F.min("linea").alias("linea"),
        array_join(sorted_lines["texto"], "\n").alias("texto"),
        max_by("open", "linea").alias("open"),
    ]
