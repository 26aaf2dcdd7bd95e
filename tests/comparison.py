"""Helpers for comparing a job's result with its reference SQL, evaluated by DuckDB."""

import math
from collections.abc import Collection
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB session with a view of every export in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query(source_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the exports in `source_dir` and return the rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    result: DataFrame, sql: str, source_dir: str, ignore: Collection[str] = ()
) -> None:
    """Assert that column names, types and rows match `sql`, with a tolerance for doubles."""
    actual_types = {name: dtype for name, dtype in result.dtypes if name not in ignore}
    with connect_duckdb(source_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in relation.types)
        expected_types = {
            name: _SPARK_TYPES.get(dtype, dtype)
            for name, dtype in zip(relation.columns, duckdb_types, strict=True)
            if name not in ignore
        }
        assert actual_types == expected_types, f"{actual_types} != {expected_types}"
        columns = sorted(actual_types, key=lambda name: actual_types[name] == "double")
        expected = relation.select(*(f'"{name}"' for name in columns)).fetchall()
    assert_same_rows(result.select(columns).collect(), expected)


def assert_same_rows(actual: Collection[tuple], expected: Collection[tuple]) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
