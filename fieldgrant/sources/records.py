"""Parse CSV records (RFC 4180) whose columns vary between files.

Spark's CSV parser requires one schema for all rows and tolerates invalid quoting. Here each record
has its own header, and invalid quoting must be detected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from fieldgrant.functions.text import trimmed
from fieldgrant.operators.sizing import fits_broadcast
from fieldgrant.workspace import materialize

# Case-sensitive null markers used in exported files.
EMPTY_CELLS = ("", "nan", "NaN", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_BLANK_CELL = r'(?U:"\s*+"|\s*+)'


def split_record(record: Column) -> Column:
    """Split a record into unquoted cells, or return null if it is not a single valid record."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    is_valid = record.rlike(rf"\A{_CELL}(?:,{_CELL})*+\z")
    return when(is_plain, split(record, ",")).when(
        is_valid, transform(raw_cells, _unquote)
    )


def quote_carriage_returns(record: Column) -> Column:
    """Quote any unquoted cells containing a carriage return, if the resulting record is valid."""
    lenient_cell = _CELL.replace(r"\r", "")
    cells = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({lenient_cell}),"), 1
    )

    def quote_cell(cell: Column) -> Column:
        needs_quotes = cell.contains("\r") & ~cell.startswith('"')
        return when(needs_quotes, concat(lit('"'), cell, lit('"'))).otherwise(cell)

    is_repairable = record.contains("\r") & record.rlike(
        rf"\A{lenient_cell}(?:,{lenient_cell})*+\z"
    )
    return when(is_repairable, array_join(transform(cells, quote_cell), ",")).otherwise(
        record
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def trim_cells(cells: Column | str) -> Column:
    """Trim each cell in an array."""

    def trim(cell: Column) -> Column:
        # Most cells begin and end in visible ASCII, and checking that is far cheaper than trimming.
        last_byte = substring(cell.cast("binary"), -1, 1)
        is_trimmed = cell.between("!", "~") & last_byte.between(b"!", b"~")
        return when(is_trimmed, cell).otherwise(trimmed(cell))

    return transform(cells, trim)


def is_non_empty(cell: Column) -> Column:
    """Check that the cell is not one of the null markers in `EMPTY_CELLS`."""
    return ~cell.isin(*EMPTY_CELLS)


def header_names(header: Column) -> Column:
    """Return the header's trimmed column names, or null if it is not a single valid record."""
    return trim_cells(split_record(header))


def is_blank_record(record: Column) -> Column:
    """Check whether all cells of a valid record are empty or whitespace."""
    return record.rlike(rf"\A{_BLANK_CELL}(?:,{_BLANK_CELL})*+\z")


def distinct_headers(records: DataFrame) -> DataFrame:
    """Return the distinct `header` values of the records."""
    headers = records.select("header").distinct()
    # The size estimate assumes no duplicate headers. Materializing them gives the actual size.
    return headers if fits_broadcast(headers) else materialize(headers)


def with_cells(
    records: DataFrame,
    layout_fn: Callable[[Column], Column],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Add each record's `cells`, its header's `layout`, and a `well_formed` flag.

    A record is well-formed if its `header` and `line` are valid and have the same number of cells.

    Args:
        records: Rows of `feed_records`.
        layout_fn: Maps an array of column names to the layout the caller needs.
        headers: Optional precomputed `distinct_headers` of these records or a superset of them.
    """
    headers = distinct_headers(records) if headers is None else headers
    with_layout = _with_layouts(records, layout_fn, headers)
    parsed = with_layout.withColumn("cells", split_record(col("line")))
    same_width = array_size("cells") == col("_width")
    return parsed.withColumn("well_formed", coalesce(same_width, lit(False))).drop(
        "_width"
    )


def _with_layouts(
    records: DataFrame, layout_fn: Callable[[Column], Column], headers: DataFrame
) -> DataFrame:
    """Parse each distinct header once and broadcast the result, as millions of records share one.

    Falls back to parsing the header per record if the headers are too large to broadcast.
    """

    def parse_headers(df: DataFrame) -> DataFrame:
        names = col("layout")
        parsed = df.withColumn("layout", header_names(col("header")))
        layout = when(names.isNotNull(), layout_fn(names))
        return parsed.withColumns({"_width": array_size(names), "layout": layout})

    if not fits_broadcast(headers):
        return parse_headers(records)
    return records.join(broadcast(parse_headers(headers)), "header", "left")


def positions_of(columns: Sequence[str]) -> Callable[[Column], Column]:
    """Return a layout function giving each column's first 0-based position, or -1 if absent."""
    return lambda names: transform(
        lit(list(columns)), lambda name: array_position(names, name).cast("int") - 1
    )


def select_cells() -> Column:
    """Select cells in the order of a `positions_of` layout, with null for missing columns."""
    # If referenced only inside the lambda, `cells` would be inlined and split once per position.
    cells = col("cells")
    return when(
        cells.isNotNull(), transform("layout", lambda position: get(cells, position))
    )
