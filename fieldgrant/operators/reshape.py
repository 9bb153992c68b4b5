"""Helpers to union DataFrames and turn named expressions into columns or rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_named_rows(
    key_col: str, rows: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry, with its key in `key_col` followed by its named expressions.

    If the expressions are aggregates, `select` computes a report with a fixed set of rows in a
    single pass. The rows are emitted even when the input is empty.
    """
    structs = [
        struct(lit(key).alias(key_col), *alias_columns(**exprs))
        for key, exprs in rows.items()
    ]
    return inline(array(*structs))


def constant_rows(
    spark: SparkSession, column: str, values: Iterable[object]
) -> DataFrame:
    """Create a DataFrame with one row per value, in the JVM to avoid starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
