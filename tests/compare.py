"""Compare Spark results against DuckDB SQL results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aeromart.plans.catalog import specification
from aeromart.sources.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_specification(name: str, data_dir: str) -> pa.Table:
    """Run the SQL specification for `name` in DuckDB against the tables in `data_dir`."""
    with connect(data_dir) as connection:
        return connection.sql(specification(name)).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Timestamps are tz-aware, so the host zone has no effect."""
    if columns:
        result = result.select(list(columns))
    return _sort_rows(
        zip(*(column.to_pylist() for column in _as_table(result).columns))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual = _as_table(result)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[str]:
    return [str(dtype).partition("[")[0] for dtype in table.schema.types]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
            for cell in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
