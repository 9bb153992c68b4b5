"""The load ledger, which records each staged row's outcome regardless of how it was loaded.

Staging tables are never rewritten to mark rows as processed. Instead, the ledger is appended to in
the same transaction as the grants, keeping the two consistent. It identifies rows by table and id,
and stores a content fingerprint so that a different row reusing an id is not treated as loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

LEDGER = "load_ledger"

# New recipients get ids above all existing ones, so the pre-load high-water mark identifies them.
LEDGER_SCHEMA = """
    source string, id bigint, fingerprint bigint, status string, error_message string,
    beneficio_id bigint, last_known_recipient bigint"""

MAX_ERROR_LENGTH = 500

BOOKKEEPING_COLUMNS = ("id", "processed", "error_message")


class ChangedInputError(RuntimeError):
    """Previously loaded input has changed, so continuing would lose or duplicate data."""


def fingerprint_sql(staged: DataFrame) -> str:
    """Return SQL that hashes a staged row's content, or reuses an existing `fingerprint` column."""
    if "fingerprint" in staged.columns:
        return "fingerprint"
    content_cols = sorted(set(staged.columns) - set(BOOKKEEPING_COLUMNS))
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in content_cols)
    return f"xxhash64({hash_args})"


def fingerprint(df: DataFrame) -> Column:
    """Return an input table's `fingerprint_sql` expression as a column named `fingerprint`."""
    return expr(fingerprint_sql(df)).alias("fingerprint")


def with_fingerprint(staged: DataFrame) -> DataFrame:
    """Add a `fingerprint` column to the staged rows."""
    return staged.withColumn("fingerprint", fingerprint(staged))


def with_load_status(staged: DataFrame, source: str, ledger: DataFrame) -> DataFrame:
    """Update `processed` and `error_message` from the ledger for rows of staging table `source`."""
    source_entries = ledger.filter(col("source") == source)
    outcomes = source_entries.select(
        struct("id", "fingerprint", "error_message").alias("outcome")
    )
    has_outcome = isnotnull("outcome")
    error = when(has_outcome, col("outcome.error_message")).otherwise(
        col("error_message")
    )
    status_cols = {"processed": has_outcome | col("processed"), "error_message": error}
    # Inline the hash: as a column, it adds a constraint the optimizer doubles for every later alias.
    join_condition = expr(
        f"id = outcome.id AND {fingerprint_sql(staged)} = outcome.fingerprint"
    )
    return (
        staged.join(outcomes, join_condition, "left")
        .withColumns(status_cols)
        .drop("outcome")
    )
