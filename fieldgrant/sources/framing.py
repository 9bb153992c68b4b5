"""Detect CSV record boundaries using only per-line counts.

A line that ends inside a quoted field either starts a multiline record or is malformed. This is
resolved before any lines are concatenated. Each line is classified twice: as starting outside and
inside a quoted field. An open record can only end at its stop, the next line that does not leave
it open. The record is valid if that line closes it correctly and the delimiter count matches.
Otherwise its first line becomes a single-line record and the next line is evaluated independently,
so an unbalanced quote affects only one line.

No step processes more than one block of a file, or one row per block, at a time.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    getbit,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.ordering import with_running_total
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.workspace import materialize

# Quotes must enclose a whole field and are escaped by doubling. A lone carriage return is data.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:{_QUOTED}"|[^",]*+)'
COMPLETE_RECORD = rf"\A(?:{_CELL},)*+{_CELL}\z"
ENDS_IN_QUOTES = rf"\A(?:{_CELL},)*+{_QUOTED}\z"
ALL_BUT_SEPARATORS = r'"[^"]*+"?|[^",]++'

BLOCK_KEYS = ["file_name", "block"]
CHUNK_KEYS = ["file_name", "chunk"]

# A segment is the range of lines between two consecutive stops in a file.
SEGMENT_KEYS = ["file_name", "stretch"]


class Framing(Enum):
    """Rule for grouping multiple lines into one record."""

    CHECKED = "if they are validly quoted and have as many cells as the header"
    TRUSTED = "if they are validly quoted, whatever their number of cells"
    SALVAGE = "as for CHECKED, but the header is the first line alone"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame, text: Column) -> DataFrame:
    """Classify each line both as the start of a record and as a continuation of a quoted field.

    As a start, a line is complete (`is_whole`), `opens` a record, or neither; `commas` counts its
    delimiters. As a continuation, `more_commas` counts its delimiters, and a line that `stops` the
    record either `closes` or invalidates it.
    """
    has_quote = col("text").contains('"')
    continuation = concat(lit('"'), "text")

    def count_delimiters(line: Column) -> Column:
        return length(regexp_replace(line, ALL_BUT_SEPARATORS, ""))

    comma_count = octet_length("text") - octet_length(replace("text", lit(",")))
    classification_cols = {
        "has_quote": has_quote,
        "is_whole": ~has_quote | col("text").rlike(COMPLETE_RECORD),
        "opens": has_quote & col("text").rlike(ENDS_IN_QUOTES),
        "commas": when(has_quote, count_delimiters(col("text"))).otherwise(comma_count),
        "stops": has_quote & ~continuation.rlike(ENDS_IN_QUOTES),
        "closes": has_quote & continuation.rlike(COMPLETE_RECORD),
        "more_commas": when(has_quote, count_delimiters(continuation)).otherwise(0),
    }
    return lines.withColumn("text", text).withColumns(classification_cols).drop("text")


def assign_record_positions(
    classified: DataFrame, framing: Framing | None
) -> DataFrame:
    """Add each line's 1-based `line_no` and the 0-based `position` of its record.

    `is_spanned` flags all lines of a multiline record, and `continues` flags all but the first.

    Args:
        classified: Materialized, classified lines with `file_name`, `block`, and a `number` that
            is sequential within each block.
        framing: The multiline rule, or None to treat every line as a record.
    """
    blocks = materialize(_block_offsets(classified))
    line_no = col("lines_before") + col("number") - col("first_number") + 1
    lines = skew_join(classified, blocks, BLOCK_KEYS, "inner", "number").withColumn(
        "line_no", line_no
    )
    if framing is None:
        single_line_flags = dict.fromkeys(("is_spanned", "continues"), lit(False))
        return lines.withColumns({"position": col("line_no") - 1, **single_line_flags})

    chunks = materialize(_chunk_bitmasks(_find_multiline_spans(lines, framing), blocks))
    bit_index = (col("line_no") % 64).cast("int")
    continuations_in_chunk = bit_count(
        call_function("shiftleft", "continuing", 63 - bit_index)
    )
    position_cols = {
        "position": col("line_no") - 1 - col("preceding") - continuations_in_chunk,
        "is_spanned": getbit("spanned", bit_index) == 1,
        "continues": getbit("continuing", bit_index) == 1,
    }
    chunked = lines.withColumn("chunk", _chunk_id(col("line_no")))
    return skew_join(chunked, chunks, CHUNK_KEYS, "inner", "number").withColumns(
        position_cols
    )


def _block_offsets(classified: DataFrame) -> DataFrame:
    """Return each block's `lines`, `first_number`, and preceding line, stop and comma counts."""
    aggs = {
        "lines": count("*"),
        "stops": count_if("stops"),
        "reach": F.sum("more_commas"),
    }
    # This window processes only one row per block.
    file_window = Window.partitionBy("file_name").orderBy("block")
    offsets = {
        f"{name}_before": F.sum(name).over(file_window) - col(name) for name in aggs
    }
    totals = classified.groupBy(*BLOCK_KEYS).agg(
        *alias_columns(first_number=F.min("number"), **aggs)
    )
    return totals.select(
        *BLOCK_KEYS, "lines", "first_number", *alias_columns(**offsets)
    )


def _find_multiline_spans(lines: DataFrame, framing: Framing) -> DataFrame:
    """Return the `first_line` and `last_line` of every multiline record.

    `reach` is the running total of `more_commas`. Computing the reach at which each opening line
    would match the header's delimiter count lets an equi-join find its closing line.
    """
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("number")
    running_totals = alias_columns(
        stretch=col("stops_before") + count_if("stops").over(block_window),
        reach=col("reach_before") + F.sum("more_commas").over(block_window),
    )
    quoted_lines = lines.filter("has_quote").select(
        *BLOCK_KEYS, "line_no", "opens", "closes", "commas", *running_totals
    )
    boundaries = materialize(quoted_lines.filter(col("opens") | col("closes")))
    openers = boundaries.filter("opens")
    join_keys = SEGMENT_KEYS
    closers = boundaries.filter("closes").select(
        *BLOCK_KEYS,
        "reach",
        *alias_columns(stretch=col("stretch") - 1, last_line=col("line_no")),
    )
    if framing is not Framing.TRUSTED:
        header_counts = materialize(
            _count_header_commas(lines, openers, closers, framing)
        )
        target_reach = col("reach") + col("header_commas") - col("commas")
        with_counts = skew_join(openers, header_counts, "file_name", "inner", "line_no")
        openers = with_counts.withColumn("reach", target_reach)
        join_keys = [*SEGMENT_KEYS, "reach"]

    # Use the first matching opener. If it is the previous stop, an earlier record may already use it.
    candidates = openers.groupBy(*join_keys).agg(
        F.min(when(col("closes"), col("line_no"))).alias("contested"),
        F.min(when(~col("closes"), col("line_no"))).alias("free"),
    )
    transition = (
        when(isnotnull("free"), lit([1, 1]))
        .when(isnotnull("contested"), lit([1, 0]))
        .otherwise(lit([0, 0]))
    )
    resolved = _with_state_before(
        closers.join(candidates, join_keys, "left").withColumn("effect", transition)
    )
    first_line = coalesce(when(col("state") == 0, col("contested")), "free")
    return resolved.select(
        "file_name", first_line.alias("first_line"), "last_line"
    ).dropna()


def _count_header_commas(
    lines: DataFrame, openers: DataFrame, closers: DataFrame, framing: Framing
) -> DataFrame:
    """Return `header_commas` for each file whose header is a valid record."""
    is_first_line = (col("block") == 0) & (col("line_no") == 1)
    header_counts = lines.filter(is_first_line & col("is_whole")).select(
        "file_name", "commas"
    )
    if framing is Framing.CHECKED:
        spans = openers.filter(is_first_line).join(
            closers.withColumnRenamed("reach", "end"), SEGMENT_KEYS
        )
        comma_count = col("commas") + col("end") - col("reach")
        header_counts = header_counts.union(spans.select("file_name", comma_count))
    return header_counts.toDF("file_name", "header_commas")


def _with_state_before(steps: DataFrame) -> DataFrame:
    """Add the `state` before each step, ordered by `last_line`. Each file starts in state 0.

    Each block is evaluated for both initial states; the preceding blocks determine which applies.
    """
    local_states = materialize(
        _with_states(steps, Window.partitionBy(*BLOCK_KEYS).orderBy("last_line"))
    )
    blocks = local_states.groupBy(*BLOCK_KEYS).agg(
        max_by("after", "last_line").alias("effect")
    )
    block_states = _with_states(
        blocks, Window.partitionBy("file_name").orderBy("block")
    )
    initial_states = block_states.select(*BLOCK_KEYS, col("before")[0].alias("start"))
    joined = skew_join(local_states, initial_states, BLOCK_KEYS, "inner", "last_line")
    return joined.withColumn("state", col("before")[col("start")])


def _with_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the states `before` and `after` each step, as pairs indexed by initial state (0 or 1).

    A step's `effect` holds its transitions from states 0 and 1, so it keeps, flips or sets the
    state. The current state is the last value set, with all subsequent flips applied.
    """
    from_0 = col("effect")[0]
    from_1 = col("effect")[1]
    last_set = last(when(from_0 == from_1, from_0 + col("flips")), ignorenulls=True)

    def state_after(initial_state: int) -> Column:
        return ((coalesce("last_set", lit(initial_state)) + col("flips")) % 2).cast(
            "int"
        )

    return (
        steps.withColumn("flips", count_if(from_0 > from_1).over(window))
        .withColumn("last_set", last_set.over(window))
        .withColumn("after", array(state_after(0), state_after(1)))
        .withColumn("before", coalesce(lag("after").over(window), lit([0, 1])))
        .drop("effect", "flips", "last_set")
    )


def _chunk_id(line_no: Column) -> Column:
    return shiftright(line_no, 6).alias("chunk")


def _chunk_bitmasks(spans: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build `spanned` and `continuing` bitmasks and the prior continuation count per 64-line chunk.

    The result is small relative to the lines, so joining it to them usually avoids a shuffle.
    """
    lines = spans.withColumn("line_no", explode(sequence("first_line", "last_line")))
    bit = expr("shiftleft(1L, int(line_no % 64))")
    bits = alias_columns(
        spanned=bit, continuing=when(col("line_no") > col("first_line"), bit)
    )
    first_line = col("lines_before") + 1
    last_line = col("lines_before") + col("lines")
    chunk_ids = explode(sequence(_chunk_id(first_line), _chunk_id(last_line))).alias(
        "chunk"
    )
    mask_inputs = [
        lines.select("file_name", _chunk_id(col("line_no")), *bits),
        blocks.select("file_name", chunk_ids),
    ]
    masks = (zeroifnull(bit_or(name)).alias(name) for name in ("spanned", "continuing"))
    chunks = union_all(mask_inputs).groupBy(*CHUNK_KEYS).agg(*masks)
    counts = chunks.withColumn("continued", bit_count("continuing"))
    return with_running_total(counts, "chunk", "continued", ["file_name"]).drop(
        "continued", "overall"
    )
