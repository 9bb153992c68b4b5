"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

import fieldgrant.llm

SYLLABLES = "ba ke di lo mu na pe ri so tu va ze".split()

# Column names that the operators use internally, and names that need quoting.
CLASHING_NAMES = (
    "row _found _seat _shard _prediction _fingerprints position line high low words ids start "
    "length piece root site template token rest count _marks a.b"
).split()

Rows = Iterable[tuple[int | None, str | None]]


def prose(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(rows: Rows, id_column: str = "doc_id") -> pa.Table:
    """Build an Arrow table from (id, text) pairs."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [{id_column: row_id, "text": text} for row_id, text in rows], schema
    )


def make_text_df(
    spark: SparkSession, rows: Rows, id_column: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs."""
    return spark.createDataFrame(table(rows, id_column)).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns, all set to "kept", whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("kept") for name in (*CLASHING_NAMES, *extra_names)}
    )


def write_corpus(output_dir: Path, documents: pa.Table, benchmark: Rows = ()) -> str:
    """Write the `documents` and `benchmark` tables to a directory and return its path."""
    output_dir.mkdir(exist_ok=True)
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(table(benchmark, "item_id"), output_dir / "benchmark.parquet")
    return str(output_dir)


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run one of the package's DuckDB reference queries and return its sorted rows."""
    statement = (
        Path(fieldgrant.llm.__file__).parent / "sql" / f"{query_name}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return sorted(connection.execute(statement).fetchall())


def sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read all rows of a sample data table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
