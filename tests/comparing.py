"""Compare results against expected rows or SQL definitions, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staylens.definitions import load_sql_definition, prepend_shared_views


def open_tables(folder: str | Path):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_reference_query(folder: str | Path, query: str) -> list[tuple]:
    """Run a SQL query against the tables in the folder, with the shared views available."""
    with open_tables(folder) as connection:
        return connection.sql(prepend_shared_views(query)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert (
            rows_match
        ), f"{found} != {wanted} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_definition(
    result: DataFrame, job: Callable, folder: str | Path
) -> None:
    with open_tables(folder) as connection:
        expected = connection.sql(load_sql_definition(job))
        assert result.columns == list(expected.columns)
        assert_same_rows(result, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{float(v) + 0.0:.7g}" if _is_float_or_decimal(v) else repr(v) for v in row
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _is_float_or_decimal(value: object) -> bool:
    return isinstance(value, float | Decimal)


def _values_match(found: object, wanted: object) -> bool:
    if _is_float_or_decimal(found) and _is_float_or_decimal(wanted):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
