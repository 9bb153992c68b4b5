"""Column expression tests with hand-computed results. All ids and phone numbers are synthetic."""

import random
from collections.abc import Callable
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fieldgrant.functions import coordinates, dates, national_id, numbers, phones, text
from fieldgrant.plans.star import vocabulary


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper that asserts an expression maps each dictionary key to its value."""

    def check_cases(expression: Callable[[Column], Column], cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"given": list(cases)}))
        assert dict(df.select("given", expression(F.col("given"))).collect()) == cases

    return check_cases


def test_trimming_handles_unicode_whitespace(check):
    padded = "\t\N{NO-BREAK SPACE} a  b\N{EM SPACE}\r\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(
        text.trimmed,
        {padded: "a  b", zero_width: zero_width, "à": "à", " ": "", None: None},
    )


def test_null_placeholders_are_nulled_in_text_but_preserved_in_codes(check):
    check(
        text.tidied,
        {" maíz ": "MAÍZ", "nan": None, " None": None, "": None, "null": "NULL"},
    )
    check(text.as_code, {" none ": "NONE", " ": None})


def test_plain_spelling_strips_spanish_diacritics_and_collapses_whitespace(check):
    check(text.plain_spelling, {"RÍO \t ÑAGÜE": "RIO NAGUE", "À": "À"})


def test_synonym_mapping_and_keyword_classification(check):
    mapping = {"ONE": ("A", "B"), "TWO": ("B", "C")}
    check(
        lambda col: text.map_synonyms(col, mapping),
        {"B": "ONE", "C": "TWO", "X": "X", None: None},
    )
    check(
        lambda col: text.map_synonyms(col, mapping, "REST"), {"X": "REST", None: None}
    )
    check(
        lambda col: text.classify_by_keywords(col, mapping, "-"),
        {"CAT": "ONE", "XC": "TWO", None: "-"},
    )


def test_parse_double_accepts_only_numeric_literals(check):
    invalid = dict.fromkeys(
        ["0,65", "nan", "Infinity", "12d", "=M7*2", "612345E", "٣", ".", "", None]
    )
    check(numbers.parse_double, {" 2.5E+00\t": 2.5, "-.5": -0.5, "+7.": 7.0, **invalid})


def test_parse_int_truncates_toward_zero_exactly(check):
    in_range = {
        "3.7": 3,
        "-3.7": -3,
        "0.99999999999999999999": 0,
        "2147483647.9": 2**31 - 1,
    }
    check(
        numbers.parse_int, {**in_range, "1e3": 1000, "2147483648": None, "1e40": None}
    )


def test_parse_decimal_rounds_half_away_from_zero_and_handles_extreme_exponents(check):
    cases = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "0e99": "0",
        "1e-99999999": "0",
        "0.001e3": "1",
    }
    invalid = {"99999999.995": None, "1e99999999": None, "0e": None}
    expected = {raw: Decimal(value) for raw, value in cases.items()} | invalid
    check(lambda col: numbers.parse_decimal(col, "decimal(10,2)"), expected)


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [(49_999_999, 10**10), (5, 1000), (-5, 1000), (5, -1000), (1, 0)]
    pairs += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**6)) for _ in range(300)
    ]
    numerators, denominators = (
        [Decimal(n) / 100 for n in values] for values in zip(*pairs, strict=True)
    )
    decimal_type = pa.decimal128(38, 2)
    df = spark.createDataFrame(
        pa.table(
            {
                "a": pa.array(numerators, decimal_type),
                "b": pa.array(denominators, decimal_type),
            }
        )
    )
    for numerator, denominator, actual in df.select(
        "*", numbers.rounded_ratio(df.a, df.b)
    ).collect():
        with localcontext(prec=60):
            expected = (
                (numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if denominator
                else None
            )
        assert actual == expected


def test_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    big = 10**9
    pairs = [
        (big + 1, big),
        (big + 2, big + 1),
        (1, 3),
        (7, 21),
        (-1, 3),
        (-big, big + 1),
        (0, 5),
    ]
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs, strict=True))), ["a", "b"])
    )
    sort_keys = {
        (a, b): key
        for a, b, key in df.select("*", numbers.ratio_sort_key(df.a, df.b)).collect()
    }
    assert (big + 1) / big == (big + 2) / (big + 1)
    assert sort_keys[1, 3] == sort_keys[7, 21]
    assert sorted(pairs, key=sort_keys.get) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_ambiguous_dates_follow_format_precedence(check):
    common_cases = {" 2024-2-3": date(2024, 2, 3), "13/02/2024": date(2024, 2, 13)}
    common_cases |= {"02/13/2024": date(2024, 2, 13)}
    common_cases |= dict.fromkeys(
        ["2024-02-30", "0000-01-01", "24-02-13", "2024-02-13 08:00:00", "2024"]
    )
    check(
        lambda col: dates.parse_date(col, dates.DAY_FIRST),
        common_cases | {"3/4/2024": date(2024, 4, 3)},
    )
    check(
        lambda col: dates.parse_date(col, dates.MONTH_FIRST),
        common_cases | {"3/4/2024": date(2024, 3, 4)},
    )


def test_parse_timestamp_rejects_incomplete_or_invalid_times(check):
    cases = {
        "3/4/2024": datetime(2024, 3, 4),
        "2024-03-04 23:59:58": datetime(2024, 3, 4, 23, 59, 58),
    }
    cases |= dict.fromkeys(
        ["2024-03-04 24:00:00", "2024-03-04 8:00", "2024-03-04  08:00:00"]
    )
    check(lambda col: dates.parse_timestamp(col, dates.MONTH_FIRST), cases)


def test_birth_date_requires_an_age_and_a_valid_year(check):
    cases = {40: date(1984, 1, 1), 0: None, 2024: None, -(2**31): None, None: None}
    check(lambda age: dates.first_of_january(dates.birth_year(age, lit(2024))), cases)


def test_strict_id_validation_reports_first_failed_check(check):
    cases = {
        "0912345675": "OK",
        "0912345678": "VERIFICADOR",
        "0972345675": "TERCER_DIGITO",
    }
    cases |= {
        "2512345675": "PROVINCIA",
        "0012345675": "PROVINCIA",
        "0912345675\n": "LONGITUD",
    }
    check(national_id.strict_verdict, cases | {None: None})


def test_check_digit_matches_reference_luhn_checksum(check):
    def is_luhn_valid(digits: str) -> bool:
        weighted = (int(digit) * (2 - index % 2) for index, digit in enumerate(digits))
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rng = random.Random(2)
    ids = [f"{rng.randrange(10**10):010d}" for _ in range(500)]
    check(
        national_id.has_valid_check_digit,
        {digits: is_luhn_valid(digits) for digits in ids},
    )


def test_id_repair(check):
    malformed = ["912345675", "912345675.0", "O912345675", "09-1234-5675"]
    edge_cases = {"012345675": "012345675", "S/N": None, "1.0.0": "10"}
    check(national_id.repaired, dict.fromkeys(malformed, "0912345675") | edge_cases)


def test_phone_normalization(check):
    national_cases = dict.fromkeys(["099-123-4567", "991234567"], "+593991234567")
    check(
        phones.international_phone,
        national_cases | {"1991234567": "1991234567", "no": None},
    )
    check(
        phones.phone_characters, {"cel. 099-1 / 098": "099-1 / 098", "no tiene": None}
    )


def test_concatenated_coordinates_are_repaired(check):
    cases = {
        "6123459876543": 612345.98,
        "6.123459e12": 612345.9,
        "9999999999": 9999999999.0,
    }
    check(coordinates.leading_coordinate, cases | {"-61234598765": -61234598765.0})
    duplicated_cases = {
        "612345612345.25": "612345.25",
        "612345612345": "612345612345",
        "1.5": "1.5",
    }
    check(coordinates.halved_if_doubled, duplicated_cases)


def test_stored_coordinates_are_migrated(check):
    valid = {
        "612345 9876543": "612345",
        "604238.835E": "604238.84",
        "12.": "12",
        "-7.5W": "7.5",
    }
    invalid = dict.fromkeys(
        ["-2.72, -79.94", "-79.5", " 612345", "None", "", "9" * 14, "1e3"]
    )
    expected = {raw: Decimal(value) for raw, value in valid.items()} | invalid
    check(coordinates.migrated_coordinate, expected)


def test_band_upper_bounds_are_inclusive(check):
    age_cases = {
        17: "MENOR",
        18: "JOVEN (18-25)",
        75: "TERCERA EDAD (66-75)",
        None: "NO ESPECIFICADO",
    }
    check(vocabulary.age_band, age_cases | {76: "TERCERA EDAD AVANZADA (>75)"})
    farm_cases = {-1.0: "NO ESPECIFICADO", 0.0: "SIN TIERRA", 0.5: "MICRO (<= 0.5 ha)"}
    check(
        vocabulary.farm_band,
        farm_cases | {50.0: "GRANDE (20-50 ha)", 50.01: "MUY GRANDE (>50 ha)"},
    )
    check(
        vocabulary.broad_farm_band,
        dict.fromkeys([1.0, 5.0], "PEQUEÑO (1-5 ha)") | {None: None},
    )
