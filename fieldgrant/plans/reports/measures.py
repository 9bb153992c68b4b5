"""Shared report measures, computed over raw grants or per-recipient subtotals.

Reports that need a recipient's address or organization pre-aggregate the grants before joining.
The join then shuffles one row per recipient, regardless of how many grants each one has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from fieldgrant.functions.numbers import rounded_mean, rounded_ratio, total
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.programs import FERTILIZER, SEEDS, UNSPECIFIED


def is_input_program() -> Column:
    """Return whether `program` is seeds or fertilizer, the two programs that reports compare."""
    return col("program").isin(SEEDS.tag, FERTILIZER.tag)


def reported_crop() -> Column:
    """Return the grant's stored crop as `crop`, replacing null with a default label."""
    return fill_null("tipo_cultivo", UNSPECIFIED).alias("crop")


def grant_measures() -> list[Column]:
    """Return the `grants`, `recipients`, `amount` and `mean_amount` aggregates over grants."""
    return alias_columns(
        grants=count("*"),
        recipients=count_distinct("beneficiario_id"),
        amount=total("monto"),
        mean_amount=rounded_mean("monto"),
    )


def recipient_subtotals(grants: DataFrame) -> DataFrame:
    """Compute `grants`, `amount` and `priced` (non-null amount count) per recipient and program."""
    return grants.groupBy("beneficiario_id", "program").agg(
        *alias_columns(grants=count("*"), priced=count("monto"), amount=F.sum("monto"))
    )


def subtotal_measures() -> list[Column]:
    """Return the equivalent of `grant_measures` over `recipient_subtotals` of a single program."""
    return alias_columns(
        grants=F.sum("grants"),
        recipients=count("*"),
        amount=total("amount"),
        mean_amount=rounded_ratio(F.sum("amount"), F.sum("priced")),
    )


def value_for_program(program_tag: str, column: str) -> Column:
    """Return the column's value for grants in the given program, and null otherwise."""
    return when(col("program") == program_tag, col(column))
