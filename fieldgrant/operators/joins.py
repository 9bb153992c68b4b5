"""Skew-resistant many-to-one joins.

Input data is skewed: a placeholder id, one large association or an empty address can be the join
key for a third of all rows. A plain shuffle join would send all of those rows to a single task.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from fieldgrant.operators.sizing import broadcast_limit, fits_broadcast

# The top-k sketch tracks this many candidate hot keys and reports at most the top 10% of them.
# This detects every key that accounts for more than about 0.1% of the rows.
TRACKED_KEYS = 10_000
MAX_HOT_KEYS = 1_000

# Hot keys are split into salt buckets, sized so that this many fill an average partition.
SLICES_PER_PARTITION = 8

# Size estimates are based on compressed bytes, so also cap the number of broadcast keys.
MAX_BROADCAST_KEYS = 500_000

# Up to this many keys are pushed down as an IN list, which lets Parquet skip row groups.
MAX_IN_LIST_KEYS = 1_000
IN_LIST_TYPES = ("string", "bigint")

# Larger key sets are broadcast as bitmaps of 64-bit words. This is the size of a word plus index.
WORD_BYTES = 16

# Target and maximum keys per Bloom filter word. Above the maximum, false positives are too common.
KEYS_PER_WORD = 6
MAX_KEYS_PER_WORD = 32

Keys = str | Sequence[str]
"""A column name or a sequence of column names."""


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    spread_by: Keys = "id",
) -> DataFrame:
    """Perform `rows.join(table, on, how)` without letting a hot key in `rows` overload one task.

    Spark broadcasts the table if it is under the session's broadcast threshold. A larger table is
    reduced with `prefilter_by_keys` if `rows` is small. If both sides are large, hot keys are
    detected and only those keys are salted.

    Args:
        rows: The large side of the join, whose keys may be skewed.
        table: The lookup side, with one or a few rows per key.
        on: Join key columns, with the same names and types on both sides. Nulls never match.
        how: Join type: left, inner, left_semi or left_anti.
        spread_by: Columns of `rows` to derive the salt from. Their values should vary within a key.
    """
    return skew_join_all(rows, [(table, on)], how, spread_by)


def skew_join_all(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Keys]],
    how: str = "left",
    spread_by: Keys = "id",
) -> DataFrame:
    """Join several lookup tables on columns of `rows`, detecting all hot keys in a single pass."""
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted on its left side")
    large_table_keys = [
        tuple(as_list(on)) for table, on in tables if not fits_broadcast(table)
    ]
    shares = {}
    if large_table_keys and fits_broadcast(rows):
        tables = [(prefilter_by_keys(table, rows, on), on) for table, on in tables]
    elif large_table_keys:
        shares = find_hot_keys(rows, large_table_keys)
    for table, on in tables:
        keys = as_list(on)
        rows = _salted_join(
            rows, table, keys, how, spread_by, shares.get(tuple(keys), {})
        )
    return rows


def find_hot_keys(
    rows: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], dict[int, float]]:
    """Return up to `MAX_HOT_KEYS` key hashes and their share of rows for each set of key columns.

    Only the key columns are read, and only fixed-size sketches are shuffled.
    """
    limits = lit(MAX_HOT_KEYS), lit(TRACKED_KEYS)
    sketches = (
        call_function("approx_top_k", xxhash64(*keys), *limits) for keys in key_sets
    )
    row_count, *top_k_results = rows.agg(F.count("*"), *sketches).first()
    return {
        keys: {key: count / row_count for key, count in top_k or [] if count > 1}
        for keys, top_k in zip(key_sets, top_k_results, strict=True)
    }


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Keys,
    shares: dict[int, float],
) -> DataFrame:
    """Join with salting, spreading each hot key across tasks in proportion to its share of rows.

    Only lookup rows for hot keys are replicated, a few copies per partition in total. The salt is
    a hash rather than a random number, so a retried task sends each row to the same partition.
    """
    spark = rows.sparkSession
    num_buckets = SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {key: math.ceil(share * num_buckets) for key, share in shares.items()}
    hot_keys = ", ".join(
        f"({key}L, {count})" for key, count in salt_counts.items() if count > 1
    )
    if not hot_keys:
        return rows.join(table, keys, how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        hot_keys_df = broadcast(spark.sql(f"VALUES {hot_keys}").toDF("_hash", "_salts"))
        hashed_df = df.withColumn("_hash", xxhash64(*keys))
        return (
            hashed_df.join(hot_keys_df, "_hash", "left")
            .drop("_hash")
            .fillna({"_salts": 1})
        )

    row_salt = pmod(F.hash(*as_list(spread_by)), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_df = add_salt_count(rows).withColumn("_salt", row_salt).drop("_salts")
    replicated_df = add_salt_count(table).withColumn("_salt", all_salts).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Prefilter `table`, keeping at least every row whose key occurs in `batch`.

    Most loads join a small batch to a large table. In that case the batch keys are broadcast and
    the table is filtered during the scan, reducing later shuffles. Small key sets are also pushed
    down to Parquet, which skips row groups using its statistics or Bloom filters. In all other
    cases prefiltering is not worth the cost, and the table is returned unchanged.
    """
    keys_df = batch.select(*as_list(on))
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    num_keys = keys_df.count()
    if num_keys > MAX_BROADCAST_KEYS:
        return table
    pushdown_cols = [name for name, dtype in keys_df.dtypes if dtype in IN_LIST_TYPES]
    if pushdown_cols and num_keys <= MAX_IN_LIST_KEYS:
        in_lists = keys_df.agg(
            *(collect_set(name).alias(name) for name in pushdown_cols)
        ).first()
        for name, values in in_lists.asDict().items():
            table = table.filter(col(name).isin(sorted(values)))
    return table.join(broadcast(keys_df.distinct()), as_list(on), "left_semi")


def prefilter_with_bloom(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Apply `prefilter_by_keys`, falling back to a broadcast Bloom filter for large key sets.

    Each key sets three bits in one word. False positives are possible, but false negatives are not.
    The batch is scanned twice, so it should be backed by files rather than a shuffle.
    """
    keys = as_list(on)
    max_words = _max_bitmap_words(table)
    filtered_df = prefilter_by_keys(table, batch, keys)
    key_types_match = table.select(*keys).dtypes == batch.select(*keys).dtypes
    if (
        filtered_df is not table
        or fits_broadcast(table)
        or not (max_words and key_types_match)
    ):
        return filtered_df
    key_hash = xxhash64(*keys)
    num_keys = batch.agg(approx_count_distinct(key_hash)).first()[0]
    if num_keys > max_words * MAX_KEYS_PER_WORD:
        return table
    word_index = shiftrightunsigned(key_hash, 18) % min(
        num_keys // KEYS_PER_WORD + 1, max_words
    )
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = batch.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom_df), might_contain, "left_semi")


def matching(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Return exactly the rows of `table` whose key occurs in `batch`. Assumes few rows per key."""
    filtered_df = prefilter_by_keys(table, batch, on)
    if filtered_df is not table:
        return filtered_df
    if (matched_df := _bitmap_join(table, batch, on, "left_semi")) is not None:
        return matched_df
    return table.join(batch.select(*as_list(on)).distinct(), as_list(on), "left_semi")


def absent_from(batch: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Return `batch` rows whose key is not in `table`. Assumes near-unique keys on both sides."""
    if (unmatched_df := _bitmap_join(batch, table, on, "left_anti")) is not None:
        return unmatched_df
    return batch.join(prefilter_by_keys(table, batch, on), as_list(on), "left_anti")


def anti_join(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of `table` whose key does not occur in `batch`."""
    if (unmatched_df := _bitmap_join(table, batch, on, "left_anti")) is not None:
        return unmatched_df
    return table.join(batch, as_list(on), "left_anti")


def _bitmap_join(
    rows: DataFrame, others: DataFrame, on: Keys, how: str
) -> DataFrame | None:
    """Run an exact semi or anti join on a bitmap of the ids in `others`, without shuffling `rows`.

    Each word covers 64 consecutive ids, so a set far too large to broadcast as rows often fits as
    a bitmap. Returns None if it doesn't fit, the key isn't one bigint, or either side is small.
    """
    key, *extra_keys = as_list(on)
    if extra_keys or any(dict(df.dtypes)[key] != "bigint" for df in (rows, others)):
        return None
    if fits_broadcast(rows) or fits_broadcast(others.select(key)):
        return None
    word_index = shiftright(key, 6)
    mask = expr(f"shiftleft(1L, int(`{key}` & 63))")
    if others.agg(approx_count_distinct(word_index)).first()[0] >= _max_bitmap_words(
        rows
    ):
        return None
    bitmap_df = others.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_present = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    # Put the key first to match the column order of a regular join on that key.
    columns = [key, *(name for name in rows.columns if name != key)]
    return rows.join(broadcast(bitmap_df), is_present, how).select(*columns)


def _max_bitmap_words(rows: DataFrame) -> int:
    return min(broadcast_limit(rows.sparkSession) // WORD_BYTES, MAX_BROADCAST_KEYS)


def filter_to_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter `table` to rows where `column` is between the batch's minimum and maximum, inclusive.

    Ids increase over time, so Parquet statistics can prune most files of a long history.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return table.filter(col(column).between(min_value, max_value))


def scalar(rows: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `rows` as a scalar subquery."""
    return rows.agg(agg_expr).scalar()


def as_list(columns: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)
