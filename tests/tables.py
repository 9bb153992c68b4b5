"""Helpers for building and inspecting test tables. All people, ids and places are fictional."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldgrant.sources.schemas import SCHEMAS, schema_of, table_path
from fieldgrant.sources.tables import link_tables
from fieldgrant.sources.warehouse import Warehouse

DEFAULT_TIMESTAMP = datetime(2024, 6, 1, 12)

# Default values for required columns that a test does not set.
DEFAULTS = {
    "feed_records": {"file_name": "file.csv", "received_at": DEFAULT_TIMESTAMP},
    "stg_semilla": {"processed": False},
    "stg_fertilizante": {"processed": False, "nombres_apellidos": "", "anio": 2024},
    "stg_plantas": {"processed": False},
    "stg_mecanizacion": {"processed": False, "nombres_apellidos": "", "anio": 2024},
    "beneficio": {
        "beneficiario_id": 1,
        "tipo_beneficio": "SEMILLAS",
        "created_at": DEFAULT_TIMESTAMP,
    },
    "beneficiario": {"nombres_completos": "STORED NAME"},
    "canton_provincia": {"zona": "RURAL"},
    "catalogo_cultivos": {"atributos": "{}"},
    "matriz_costos": {"total_declarado": 0, "tolerancia": 0},
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Return the Arrow schema of an input table. Requires an active Spark session."""
    return to_arrow_schema(schema_of(table))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Default ids start at 1; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        schema = arrow_schema(table)
        decimal_columns = [
            field.name for field in schema if pa.types.is_decimal(field.type)
        ]
        rows = []
        for row_id, overrides in enumerate(tables.pop(table, ()), start=1):
            assert set(overrides) <= set(
                schema.names
            ), f"{table} has no such columns: {overrides}"
            row = {schema.names[0]: row_id, **DEFAULTS.get(table, {}), **overrides}
            decimal_values = {
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            }
            rows.append(row | decimal_values)
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, table))
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def csv_record(cells: Sequence[str]) -> str:
    """Format the cells as a single CSV record, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def make_feed_record(feed: str, cells: Mapping[str, str]) -> dict:
    """Build a `feed_records` row from a mapping of header names to cell values."""
    return {
        "feed": feed,
        "header": csv_record(list(cells)),
        "line": csv_record(list(cells.values())),
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def dump_tables(
    spark: SparkSession, warehouse_dir: str, *tables: str
) -> dict[str, list[str]]:
    """Snapshot the rows of the given tables (all by default) for before/after comparisons."""
    warehouse = Warehouse(spark, warehouse_dir)
    names = tables or warehouse.names()
    return {name: sorted(map(repr, warehouse.read(name).collect())) for name in names}


def get_table_folders(spark: SparkSession, warehouse_dir: str) -> dict[str, set[str]]:
    """Return the folders of each warehouse table, for detecting subsequent writes."""
    warehouse = Warehouse(spark, warehouse_dir)
    return {name: set(warehouse.folders(name)) for name in warehouse.names()}


def linked(spark: SparkSession, data_dir: str, warehouse_dir: str) -> str:
    """Link all tables in `data_dir` into the warehouse, as the CLI does, and return its path."""
    link_tables(Warehouse(spark, warehouse_dir), data_dir)
    return warehouse_dir


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str = "id"
) -> int:
    """Count child rows whose foreign key matches no parent row."""
    return (
        child_df.select(foreign_key)
        .join(parent_df.select(parent_key).toDF(foreign_key), foreign_key, "left_anti")
        .count()
    )


def is_unique_key(df: DataFrame, column: str) -> bool:
    """Return whether all values in the column are unique and non-null."""
    values = [value for (value,) in df.select(column).collect()]
    return None not in values and len(set(values)) == len(values)
