"""Expressions that validate and repair the cédula, Ecuador's national id.

A cédula has ten digits: two for the province, one for the holder type, six for a serial number
and a Luhn check digit. A tax number is a cédula with a three-digit suffix.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_replace, substring, translate, when

from fieldgrant.functions.text import digits_only, first_matching_label, null_if_empty

# Entered by clerks when a person's id is unavailable, so many different people share it.
PLACEHOLDER_ID = "9999999999"

TEN_DIGITS_PATTERN = r"\A[0-9]{10}\z"
# Province codes 01 to 24; lenient validation also accepts 25 to 30 and 90 to 99.
STRICT_PROVINCE_PATTERN = r"\A(?:0[1-9]|1[0-9]|2[0-4])"
LENIENT_PROVINCE_PATTERN = r"\A(?:0[1-9]|[12][0-9]|30|9[0-9])"
NATURAL_PERSON_PATTERN = r"\A[0-9]{2}[0-6]"

STATUS_OK = "OK"


def has_valid_check_digit(ten_digits: Column) -> Column:
    """Validate the Luhn checksum. Only meaningful for strings of exactly ten ASCII digits."""
    doubled = translate(ten_digits, "0123456789", "0246813579")
    digits = [
        substring(doubled if pos % 2 else ten_digits, pos, 1) for pos in range(1, 11)
    ]
    # Each ASCII code is its digit plus 48; the total offset of 480 has no effect modulo 10.
    return reduce(add, map(F.ascii, digits)) % 10 == 0


def strict_verdict(cedula: Column) -> Column:
    """Return the label of the first strict check the id fails, or OK. Nulls are preserved."""
    failures = {
        "LONGITUD": ~cedula.rlike(TEN_DIGITS_PATTERN),
        "PROVINCIA": ~cedula.rlike(STRICT_PROVINCE_PATTERN),
        "TERCER_DIGITO": ~cedula.rlike(NATURAL_PERSON_PATTERN),
        "VERIFICADOR": ~has_valid_check_digit(cedula),
    }
    return first_matching_label(failures, when(cedula.isNotNull(), STATUS_OK))


def repaired(upper_text: Column | str) -> Column:
    """Fix common data entry errors and return the id's digits, or null if it has none.

    Spreadsheets add ".0" and drop a leading zero; people type the letter O for a zero.
    """
    digits = digits_only(translate(regexp_replace(upper_text, r"\.0\z", ""), "O", "0"))
    return null_if_empty(regexp_replace(digits, r"\A([1-9][0-9]{8})\z", "0$1"))


def passes_lenient_validation(digits: Column) -> Column:
    """Check whether a digits-only id is null, overlong, or ten digits with a plausible province."""
    is_plausible = (length(digits) == 10) & digits.rlike(LENIENT_PROVINCE_PATTERN)
    return digits.isNull() | (length(digits) > 10) | is_plausible


def strip_tax_suffix(digits: Column | str) -> Column:
    """Keep the first ten digits, converting a tax number to its holder's cédula."""
    return substring(digits, 1, 10)


def parse_id_or_tax_number(text: Column | str) -> Column:
    """Return the text's digits if there are exactly ten or thirteen, else null."""
    digits = digits_only(text)
    return when(length(digits).isin(10, 13), digits)


def identifying_id_or_null(cedula: Column) -> Column:
    """Return the id if it can identify one person (ten digits, not the placeholder), else null."""
    return when(cedula.rlike(TEN_DIGITS_PATTERN) & (cedula != PLACEHOLDER_ID), cedula)
