"""Expressions for numeric parsing, safe division and bucketing.

None of them raises on bad input, whether or not the session runs in ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    pmod,
    rlike,
    struct,
    try_divide,
    when,
)

from fieldgrant.functions.text import (
    extract_full_match,
    first_matching_label,
    full_match_pattern,
)

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent. Spark's
# casts are more permissive: they accept "nan", "Infinity", "12d" and non-ASCII digits.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Numeric strings that are 0 in any decimal type. Spark's decimal parser would reject 0e99 as too
# large, and would spend minutes expanding the digits of 1e-99999999.
_ZERO_OR_UNDERFLOW_PATTERN = r"[+-]?+(?:[0.]++[eE]|[0-9.]++[eE]-0*+[0-9]{5})"

TOTAL = "decimal(38,2)"
"""Output type for monetary and area totals."""


def extract_numeric_text(text: Column | str) -> Column:
    """Return the trimmed text if it is a number in plain or scientific notation, else null."""
    return extract_full_match(text, f"({NUMBER_PATTERN})")


def parse_double(text: Column | str) -> Column:
    """Parse a double, returning null for non-numeric text."""
    return extract_numeric_text(text).try_cast("double")


def parse_decimal(text: Column | str, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero; return null if non-numeric or on overflow."""
    is_zero = rlike(
        text,
        lit(full_match_pattern(f"(?={_ZERO_OR_UNDERFLOW_PATTERN}){NUMBER_PATTERN}")),
    )
    numeric_text = extract_full_match(
        text, f"(?!{_ZERO_OR_UNDERFLOW_PATTERN})({NUMBER_PATTERN})"
    )
    return coalesce(numeric_text, when(is_zero, "0")).try_cast(decimal_type)


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating toward zero; return null if non-numeric or on overflow."""
    integer_part = extract_full_match(text, r"([+-]?+[0-9]++)(?:\.[0-9]*+)?+")
    return coalesce(integer_part.try_cast("int"), parse_double(text).try_cast("int"))


def total(values: Column | str) -> Column:
    """Sum the non-null values as `TOTAL`, returning null if there are none."""
    return F.sum(values).cast(TOTAL)


def total_or_zero(values: Column | str) -> Column:
    """Sum the non-null values as `TOTAL`, returning 0 if there are none."""
    return sum_or_zero(values).cast(TOTAL)


def sum_or_zero(values: Column | str) -> Column:
    """Like `total_or_zero`, but without the cast, leaving precision for further arithmetic."""
    return coalesce(F.sum(values), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage as a double, or null if the denominator is 0."""
    return safe_divide(numerator * 100, denominator)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide decimals or integers exactly, rounding half away from zero to two decimal places.

    Spark rounds a high-precision decimal quotient to six places, and double rounding can be off by
    a cent. Truncating the quotient to three places first gives the correct result.
    """
    dividend = numerator.cast("decimal(32,2)") * 1000
    thousandths = call_function("div", dividend, when(denominator != 0, denominator))
    return F.round(thousandths.cast("decimal(20,0)") / 1000, 2).cast(TOTAL)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the exact percentage, rounded half away from zero to two decimal places."""
    return rounded_ratio(numerator * 100, denominator)


def rounded_mean(values: Column | str) -> Column:
    """Average the non-null values, rounding half away from zero to two decimal places."""
    return rounded_ratio(F.sum(values), count(values))


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for `numerator / denominator`. Requires scale <= 4 and denominator > 0.

    Floating-point error can make equal ratios differ and unequal ones compare equal. This uses
    two-step long division, dividing the first step's remainder, and is accurate to 20 places.
    """
    dividend = (numerator.cast("decimal(24,4)") * 10**12).cast("decimal(34,0)")
    divisor = (denominator.cast("decimal(26,4)") * 10**4).cast("decimal(26,0)")
    remainder = pmod(dividend, divisor).cast("decimal(26,0)")
    return struct(
        ((dividend - remainder) / divisor).alias("leading"),
        (remainder / divisor).alias("trailing"),
    )


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the first bucket with upper bound >= value, else `overflow_label`. Preserves nulls."""
    conditions = {label: value <= bound for label, bound in upper_bounds.items()}
    return first_matching_label(conditions, when(value.isNotNull(), overflow_label))


def null_if_out_of_range(value: Column, low: object, high: object) -> Column:
    """Return the value if it is between `low` and `high` (inclusive), else null."""
    return when(value.between(low, high), value)
