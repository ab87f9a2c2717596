"""Helpers for collecting results as Python values and comparing them with DuckDB output."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet file or directory in ``data_dir`` registered as a view named after it."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted in an engine-independent order."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=_sort_key,
    )


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance and other values exactly."""
    found_rows = to_sorted_rows(found)
    expected_rows = to_sorted_rows(expected)
    for found_row, expected_row in zip(found_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql`` in DuckDB."""
    found = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert _get_column_types(found) == _get_column_types(expected)
    assert_same_rows(found, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected
