"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, in order. Uses Arrow to keep timestamps timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its scan nodes. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a dataset's tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_duckdb(data_dir, sql)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"got {_column_types(actual_table)}, expected {_column_types(expected_table)}"
    assert_rows_equal(actual_table, collect_rows(expected_table))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    normalized_values = [
        value.timestamp() if hasattr(value, "timestamp") else value
        for value in exact_values
    ]
    return [repr(normalized_values), [value is None for value in row], repr(row)]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "clock time"
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return str(data_type)
