"""Comparing a job's result with its plain SQL statement."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from fieldgrant.plain_sql import load_plain_sql
from fieldgrant.sources.schemas import SCHEMAS, table_path

# Estimates may miss the exact count by 5% or by 2, whichever is more.
ESTIMATED_COLUMNS = {"approx_distinct", "approx_recipients"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view on each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def diff_against_sql(
    result: DataFrame, job: Callable, data_dir: str | Path
) -> list[str]:
    """Where the result departs from the job's SQL, in the columns that the SQL states."""
    with connect(data_dir) as connection:
        cursor = connection.execute(load_plain_sql(job))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    if columns != [name for name in result.columns if name in columns]:
        return [f"columns {result.columns} against {columns}"]

    def in_order(rows: list) -> list[tuple]:
        def exact_part(row: tuple) -> str:
            cells = zip(columns, row, strict=True)
            return repr(
                [
                    _sort_key(cell)
                    for name, cell in cells
                    if name not in ESTIMATED_COLUMNS
                ]
            )

        return sorted(map(_to_nested_tuples, rows), key=exact_part)

    actual, expected = in_order(result.select(*columns).collect()), in_order(expected)
    if len(actual) != len(expected):
        return [f"{len(actual)} rows against {len(expected)}"]
    return [
        f"{name}: {got!r} against {wanted!r} in the row starting {row[:2]}"
        for row, stated in zip(actual, expected, strict=True)
        for name, got, wanted in zip(columns, row, stated, strict=True)
        if not _values_match(name, got, wanted)
    ]


def _to_nested_tuples(value: object) -> object:
    """Rows, structs and arrays of either engine as nested tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (Row, list, tuple))
        else value
    )


def _sort_key(value: object) -> object:
    """The value in a form that both engines agree on to the letter, for lining rows up."""
    if isinstance(value, tuple):
        return len(value)
    return f"{value + 0:.6g}" if isinstance(value, float) else value


def _values_match(column: str, got: object, wanted: object) -> bool:
    if got is None or wanted is None:
        return got is wanted
    if column in ESTIMATED_COLUMNS:
        return abs(got - wanted) <= max(0.05 * wanted, 2)
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
