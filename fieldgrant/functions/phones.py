"""Expressions that normalize phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from fieldgrant.functions.text import digits_only, trim_to_null, null_if_empty

COUNTRY_CODE = "+593"


def international_phone(text: Column | str) -> Column:
    """Extract the digits and add the country code to national numbers; return null if no digits."""
    digits = null_if_empty(digits_only(text))
    return regexp_replace(digits, r"\A0?([0-9]{9})\z", f"{COUNTRY_CODE}$1")


def phone_characters(text: Column | str) -> Column:
    """Keep only the digits and separators of one or more numbers; return null if none remain."""
    return trim_to_null(regexp_replace(text, "[^0-9 /-]+", ""))
