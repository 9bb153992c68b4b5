"""Named row-level validation rules, evaluated in a single projection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, concat_ws, count_if, size, split, when

Rules = Mapping[str, Column]
"""Maps each error code to its violation condition. A null condition is not a violation."""


def failed_rules(rules: Rules) -> Column:
    """Return the error codes of violated rules in rule order, or an empty array if all pass."""
    codes = concat_ws(
        ",", *(when(is_violated, code) for code, is_violated in rules.items())
    )
    # Splitting a string supports codegen, whereas filtering an array with a lambda does not.
    return array_remove(split(codes, ","), "")


def validate(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `errors`, the codes of violated rules, and `es_valido`, true if there are none."""
    validated_df = df.withColumn("errors", failed_rules(rules))
    return validated_df.withColumn("es_valido", size("errors") == 0)


def rule_violation_counts(rules: Rules) -> dict[str, Column]:
    """Return aggregate expressions that count the rows violating each rule."""
    return {code: count_if(is_violated) for code, is_violated in rules.items()}
