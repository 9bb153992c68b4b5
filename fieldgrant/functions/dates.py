"""Expressions that parse dates entered by field offices and derive birth dates from ages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    when,
)

from fieldgrant.functions.text import full_match_pattern

_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_TIME_SUFFIX = r"(?U)(?<=[0-9])( (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\s*+\z"

DateFormat = tuple[str, str]
"""A regex and the replacement that reorders its capture groups as year-month-day."""

YEAR_MONTH_DAY: DateFormat = (
    full_match_pattern(f"{_YEAR}-{_MONTH}-{_DAY}"),
    "$1-$2-$3",
)
DAY_MONTH_YEAR: DateFormat = (
    full_match_pattern(f"{_DAY}/{_MONTH}/{_YEAR}"),
    "$3-$2-$1",
)
MONTH_DAY_YEAR: DateFormat = (
    full_match_pattern(f"{_MONTH}/{_DAY}/{_YEAR}"),
    "$3-$1-$2",
)

# Format precedence for ambiguous dates such as 03/04/2024.
DAY_FIRST = (YEAR_MONTH_DAY, DAY_MONTH_YEAR, MONTH_DAY_YEAR)
MONTH_FIRST = (YEAR_MONTH_DAY, MONTH_DAY_YEAR, DAY_MONTH_YEAR)


def parse_date(text: Column, formats: tuple[DateFormat, ...]) -> Column:
    """Parse the trimmed text with the first format that yields a valid date, else return null."""
    candidates = (
        when(
            text.rlike(pattern),
            regexp_replace(text, pattern, replacement).try_cast("date"),
        )
        for pattern, replacement in formats
    )
    return coalesce(*candidates)


def parse_timestamp(text: Column, formats: tuple[DateFormat, ...]) -> Column:
    """Like `parse_date`, but return a `timestamp_ntz`, at midnight unless " HH:MM:SS" follows."""
    date_part = parse_date(regexp_replace(text, _TIME_SUFFIX, ""), formats)
    time_part = regexp_extract(text, _TIME_SUFFIX, 1)
    return concat(date_part.cast("string"), time_part).try_cast("timestamp_ntz")


def birth_year(age: Column, year: Column) -> Column:
    """Subtract the age from the year. An age or year of 0 is treated as missing and yields null."""
    return when((age != 0) & (year != 0), year.cast("bigint") - age)


def is_valid_year(year: Column) -> Column:
    """Check whether the year is in the supported range, 1 to 9999."""
    return year.between(1, 9999)


def first_of_january(year: Column) -> Column:
    """Return January 1 of the year, or null if the year is out of range."""
    return when(is_valid_year(year), make_date(year.cast("int"), lit(1), lit(1)))
