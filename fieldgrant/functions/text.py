"""Expressions that clean manually entered text: whitespace, null markers, accents and synonyms."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
    when,
)

# Every character with Unicode's White_Space property, which is also what (?U)\s matches in a
# regex. Spark's trim() only strips U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Uppercased placeholders that spreadsheet exports write for empty cells.
NULL_MARKERS = ("", "NAN", "NONE")

# Uppercase accented Spanish letters and their unaccented equivalents.
ACCENTED_LETTERS = "ÁÉÍÓÚÜÑ"
UNACCENTED_LETTERS = "AEIOUUN"

Vocabulary = Mapping[str, Sequence[str]]
"""Mapping of canonical labels to their synonyms or keywords. Earlier labels take precedence."""


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace any of the given values with null."""
    # Referencing `text` twice in the condition makes Spark evaluate it once and reuse it as the value.
    return when(text.isNotNull() & ~text.isin(*null_values), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text.isNotNull() & (text != ""), text)


def full_match_pattern(pattern: str) -> str:
    """Anchor the pattern to match an entire string, ignoring surrounding whitespace."""
    return rf"(?U)\A\s*+(?:{pattern})\s*+\z"


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if the pattern matches the entire trimmed text, else null."""
    return get(regexp_extract_all(text, lit(full_match_pattern(pattern))), 0)


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trimmed(text))


def as_code(text: Column | str) -> Column:
    """Trim and uppercase the text, returning null if blank. Unlike `tidied`, keeps NAN and NONE."""
    return upper(trim_to_null(text))


def tidied(text: Column | str, missing: Sequence[str] = NULL_MARKERS) -> Column:
    """Trim and uppercase the text, returning null if it matches a marker in `missing`."""
    return null_if_in(upper(trimmed(text)), missing)


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with a constant default."""
    return coalesce(value, lit(default))


def digits_only(text: Column | str) -> Column:
    """Remove everything except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def plain_spelling(upper_text: Column | str) -> Column:
    """Strip Spanish accents from uppercase text and collapse whitespace to single spaces."""
    unaccented = translate(upper_text, ACCENTED_LETTERS, UNACCENTED_LETTERS)
    return regexp_replace(unaccented, r"(?U)\s+", " ")


def first_matching_label(
    conditions: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, else the default."""
    if not conditions:
        return lit(default).cast("string")
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def map_synonyms(
    text: Column, synonyms: Vocabulary, others: str | None = None
) -> Column:
    """Map a synonym to its canonical label.

    Nulls are preserved. Unmatched text maps to `others` if provided, and is otherwise unchanged.
    """
    fallback = text if others is None else when(text.isNotNull(), others)
    return first_matching_label(
        {label: text.isin(*words) for label, words in synonyms.items()}, fallback
    )


def classify_by_keywords(text: Column, keywords: Vocabulary, default: str) -> Column:
    """Return the first label with a keyword that is a substring of the text, else the default."""
    conditions = {
        label: reduce(or_, map(text.contains, words))
        for label, words in keywords.items()
    }
    return first_matching_label(conditions, default)
