"""Expressions that clean and validate coordinates given in degrees or UTM metres."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    regexp_replace,
    rpad,
    shiftright,
    substr,
    when,
)

from fieldgrant.functions.numbers import (
    extract_numeric_text,
    parse_decimal,
    parse_double,
)
from fieldgrant.functions.text import first_matching_label, fill_null

AxisRanges = tuple[tuple[int, int], ...]

# Ecuador's bounds along each axis, in degrees and in UTM metres.
X_AXIS_RANGES: AxisRanges = ((-82, -75), (500_000, 800_000))
Y_AXIS_RANGES: AxisRanges = ((-5, 2), (9_700_000, 10_100_000))

COORDINATE_TYPE = "decimal(15,2)"
MAX_COORDINATE = 999_999_999

_UNSIGNED_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]*+)?+"


def is_within_country_bounds(value: Column, ranges: AxisRanges) -> Column:
    """Check whether a value is within the country's bounds (inclusive)."""
    return reduce(or_, (value.between(low, high) for low, high in ranges))


def is_invalid_coordinate(text: Column, ranges: AxisRanges) -> Column:
    """Check whether the text is non-null and either non-numeric or outside the country's bounds."""
    return text.isNotNull() & ~fill_null(
        is_within_country_bounds(parse_double(text), ranges), False
    )


def coordinate_status(text: Column, ranges: AxisRanges) -> Column:
    """Classify a raw coordinate as missing, non_numeric, out_of_range or valid."""
    value = parse_double(text)
    conditions = {
        "valid": is_within_country_bounds(value, ranges),
        "out_of_range": value.isNotNull(),
        "non_numeric": text.isNotNull(),
    }
    return first_matching_label(conditions, "missing")


def leading_coordinate(text: Column | str) -> Column:
    """Parse a coordinate. If two are concatenated, read the first eight digits as NNNNNN.NN."""
    value = parse_double(text)
    mantissa = regexp_replace(extract_numeric_text(text), r"\A[+0.]++|\.|[eE].*+", "")
    leading = rpad(mantissa, 8, "0").try_cast("double") / 100
    return when(value >= 1e10, leading).otherwise(value)


def null_unless_strictly_in_bounds(value: Column, ranges: AxisRanges) -> Column:
    """Return the value if it is within the country's bounds (exclusive), else null."""
    return when(
        reduce(or_, ((value > low) & (value < high) for low, high in ranges)), value
    )


def clean_coordinate_text(text: Column | str) -> Column:
    """Remove everything except ASCII digits, decimal points and minus signs."""
    return regexp_replace(text, "[^0-9.-]+", "")


def halved_if_doubled(characters: Column) -> Column:
    """Truncate an overlong integer part to its first half, assuming it was entered twice."""
    integer_length = instr(characters, ".") - 1
    first_half = left(characters, shiftright(integer_length, 1))
    fraction = substr(characters, integer_length + 1)
    return when(integer_length > 10, concat(first_half, fraction)).otherwise(characters)


def parse_bounded_coordinate(text: Column | str) -> Column:
    """Parse a coordinate, returning null if it is non-numeric or exceeds `MAX_COORDINATE`."""
    value = parse_double(text)
    return when(value <= MAX_COORDINATE, value)


def cast_coordinate(value: Column) -> Column:
    """Cast a coordinate of any type to the decimal type used to store and compare addresses."""
    return parse_decimal(value.cast("string"), COORDINATE_TYPE)


def migrated_coordinate(text: Column | str) -> Column:
    """Parse the first number in stored coordinate text as a decimal, stripping unit letters.

    Only unsigned numbers are accepted, so degrees west or south become null.
    """
    first_value = regexp_replace(text, rf"(?s)\A({_UNSIGNED_NUMBER_PATTERN}) .*+", "$1")
    has_unit = first_value.rlike(r"[0-9]\.?[A-Z]")
    cleaned = when(has_unit, regexp_replace(first_value, "[^0-9.]+", "")).otherwise(
        first_value
    )
    return when(
        cleaned.rlike(rf"\A{_UNSIGNED_NUMBER_PATTERN}\z"),
        cleaned.try_cast(COORDINATE_TYPE),
    )
