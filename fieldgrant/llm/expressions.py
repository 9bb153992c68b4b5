"""Native column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes (empty for null), so Python workers can skip decoding."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascending_sequence(start: Column | int, stop: Column, step: int = 1) -> Column:
    """Return the range from `start` to `stop` inclusive, or an empty array if `stop < start`."""
    numbers = sequence(lit(start), stop, lit(step))
    return when(stop >= start, numbers).otherwise(array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in log2(n) passes.

    `combine` must be associative and have zero as its identity, like addition.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        return aggregate(
            ascending_sequence(0, log2(size(values)).cast("int")), values, scan_step
        )

    return let(numbers, scan)
