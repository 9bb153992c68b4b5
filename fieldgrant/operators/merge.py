"""Upserts implemented as joins, since Parquet tables do not support MERGE."""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


class MergePolicy(Enum):
    """How an incoming value is merged with the stored value when a key exists on both sides."""

    OVERWRITE = "replaces it, even with null"
    UPDATE = "replaces it, unless it is null"
    FILL = "replaces it only where the stored value is null"
    KEEP = "leaves it alone"


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    policies: Mapping[str, MergePolicy],
) -> DataFrame:
    """Merge the incoming rows into the stored table and add an `action` column.

    Both sides must have at most one row per `key`. New keys are inserted with their incoming
    values. For existing keys, each shared column is merged using its policy, which defaults to
    `KEEP`. A column present on only one side is null for rows present only on the other.
    """
    old_df = stored.select(key, struct("*").alias("old"))
    new_df = incoming.select(key, struct("*").alias("new"))
    in_stored = isnotnull("old")
    in_incoming = isnotnull("new")

    def merge_column(name: str) -> Column:
        old_value = col(f"old.{name}")
        new_value = col(f"new.{name}")
        if name not in incoming.columns:
            return old_value
        if name not in stored.columns:
            return new_value
        match policies.get(name, MergePolicy.KEEP):
            case MergePolicy.OVERWRITE:
                return when(in_incoming, new_value).otherwise(old_value)
            case MergePolicy.UPDATE:
                return coalesce(new_value, old_value)
            case MergePolicy.FILL:
                return coalesce(old_value, new_value)
            case MergePolicy.KEEP:
                return when(in_stored, old_value).otherwise(new_value)

    action = when(~in_stored, INSERTED).when(in_incoming, UPDATED).otherwise(UNCHANGED)
    columns = [
        merge_column(name).alias(name)
        for name in dict.fromkeys(stored.columns + incoming.columns)
    ]
    return old_df.join(new_df, key, "full").select(*columns, action.alias("action"))
