"""Surrogate key generation without a global sequence shared across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

from fieldgrant.operators.joins import Keys, as_list
from fieldgrant.workspace import materialize

ID_BUCKETS = 1 << 16
MAX_PARTITIONS = 1 << 20


def assign_ids(
    df: DataFrame, id_col: str, key: Keys, after: int | Column = 0
) -> DataFrame:
    """Assign an id greater than `after` to each row that does not have one.

    Rows are hashed by their unique `key` into `ID_BUCKETS` buckets, each numbered independently:
    bucket 0 assigns 1, 1 + ID_BUCKETS, ..., bucket 1 assigns 2, 2 + ID_BUCKETS, and so on. This
    takes one shuffle. Unlike hashes, the ids cannot collide. Unlike `monotonically_increasing_id`,
    they are deterministic regardless of partitioning and task retries. They are not consecutive.
    """
    keys = as_list(key)
    if id_col not in df.columns:
        df = df.withColumn(id_col, lit(None).cast("bigint"))
    null_ids_first = Window.partitionBy("_lane").orderBy(isnotnull(id_col), *keys)
    row_index = row_number().over(null_ids_first).cast("bigint") - 1
    return (
        df.withColumn("_lane", pmod(xxhash64(*keys), lit(ID_BUCKETS)))
        .withColumn("_number", row_index * ID_BUCKETS + col("_lane") + 1)
        .withColumn(id_col, coalesce(id_col, col("_number") + after))
        .drop("_lane", "_number")
    )


def materialize_with_ids(
    df: DataFrame, id_col: str, condition: Column, after: int
) -> DataFrame:
    """Materialize `df`, assigning unique ids greater than `after` to rows matching `condition`.

    Each partition is numbered independently, so no shuffle or sort is needed. The ids depend on
    the partitioning, but they are persisted with the rows, so all readers see the same values.
    """
    partition = spark_partition_id()
    monotonic_id = monotonically_increasing_id()
    row_index = monotonic_id - shiftleft(partition.cast("bigint"), 33)
    offset = when(
        partition < MAX_PARTITIONS, row_index * MAX_PARTITIONS + partition + 1
    ).otherwise(
        raise_error(f"rows in more than {MAX_PARTITIONS} partitions cannot be numbered")
    )
    return materialize(df.withColumn(id_col, when(condition, offset + after)))
