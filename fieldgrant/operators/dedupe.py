"""Deduplication that keeps the first row per key.

These operators use aggregation instead of window ranking. Map-side partial aggregation means that
even a key covering a third of the table contributes only one row per task to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fieldgrant.operators.joins import Keys, as_list, skew_join
from fieldgrant.workspace import materialize


def deduplicate_by_key(
    df: DataFrame, key: Keys, order: Keys = "id", **aggs: Column
) -> DataFrame:
    """Return the first row per key by `order`, preserving all of its values, including nulls.

    Null keys are grouped like any other value. `aggs` are aggregates computed per key, and
    replace any columns with the same name.
    """
    keys = as_list(key)
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    first_row = min_by(struct(*value_cols), struct(*as_list(order))).alias("_first")
    agg_cols = [expr.alias(name) for name, expr in aggs.items()]
    return df.groupBy(*keys).agg(first_row, *agg_cols).select(*keys, "_first.*", *aggs)


def first_non_null(column: str, order: Column | str = "id") -> Column:
    """Return an aggregate expression for the first non-null value by `order`."""
    return min_by(column, when(isnotnull(column), struct(order)))


def last_non_null(column: str, order: Column | str = "id") -> Column:
    """Return an aggregate expression for the last non-null value by `order`."""
    return max_by(column, when(isnotnull(column), struct(order)))


def flag_duplicates(df: DataFrame, key: Keys, flag_col: str) -> DataFrame:
    """Add `flag_col`, which is true if a row with a lower `id` has the same key.

    Keys containing a null are never flagged. Only duplicated keys are joined back, and there are
    usually few enough to broadcast.
    """
    keys = as_list(key)
    key_counts = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("id").alias("_first_id"), count("*").alias("_rows"))
    )
    duplicate_keys = materialize(key_counts.filter(col("_rows") > 1).drop("_rows"))
    is_duplicate = coalesce(col("id") > col("_first_id"), lit(False))
    return skew_join(df, duplicate_keys, keys).select(
        *df.columns, is_duplicate.alias(flag_col)
    )
