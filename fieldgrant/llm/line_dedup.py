"""Line-level deduplication across documents, to remove footers, disclaimers and copied passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fieldgrant.llm.corpus import (
    apply_findings,
    resize_output_partitions,
    row_key,
    unused_column_name,
)
from fieldgrant.llm.expressions import ascii_lower, let, null_to_empty
from fieldgrant.operators.joins import skew_join, prefilter_with_bloom
from fieldgrant.operators.sizing import fits_broadcast
from fieldgrant.workspace import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"

# Lines are keyed by a 128-bit hash, because 64-bit hashes would collide at a trillion lines.
LINE_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate frequent lines, keeping each only in the highest-id document that contains it.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Counting shuffles only hashes and positions. Texts that may lose lines are then shuffled once to
    join with the positions to drop, so no executor has to hold the positions for all texts.

    A null or empty text counts as one empty line and is left unchanged. Frequency is the number of
    distinct `doc_id` values, so duplicate rows count once and produce identical output rows. Rows
    with a null id are not counted and never keep a frequent line. Rows are kept even if all their
    lines are dropped. Empty input returns no rows. Each text is also held in memory as a line array.

    Args:
        docs: Documents with `doc_id` and `text`; other columns are passed through.
        min_documents: Minimum number of documents containing a line for it to count as frequent.
        min_length: Lines with fewer code points than this after trimming are always kept.

    Returns:
        The input rows with the remaining lines as `text`, plus `n_lines` (before dropping) and
        `n_dropped`. Existing columns with these names are overwritten.
    """
    lines = materialize(_hash_lines(docs, min_length))
    line_stats = lines.groupBy(*LINE_HASH_COLUMNS).agg(
        count_distinct("row.doc_id").alias("documents"),
        F.max("row.doc_id").alias("keeper"),
    )
    frequent_lines = line_stats.filter(col("documents") >= min_documents).drop(
        "documents"
    )
    frequent_lines = materialize(resize_output_partitions(frequent_lines, docs))
    candidates = (
        lines
        if fits_broadcast(frequent_lines)
        else prefilter_with_bloom(lines, frequent_lines, LINE_HASH_COLUMNS)
    )
    lines_to_drop = (
        skew_join(
            candidates, frequent_lines, LINE_HASH_COLUMNS, "inner", spread_by="row"
        )
        .filter(~col("row.doc_id").eqNullSafe(col("keeper")))
        .groupBy("row")
        .agg(collect_set("position").alias("positions"))
    )
    lines_to_drop = materialize(resize_output_partitions(lines_to_drop, docs))
    return apply_findings(docs, lines_to_drop, _rebuild_text, may_broadcast=False)


def drop_repeated_lines_and_remnants(docs: DataFrame) -> DataFrame:
    """Apply `drop_repeated_lines`, then drop the fragments it leaves of duplicate documents.

    Given three identical texts, the one with the highest id stays intact and the others keep only
    their short lines, so downstream steps can no longer detect them as duplicates. A row that loses
    lines is therefore dropped entirely if a row with a higher id had the same original text.
    """
    digest_col = unused_column_name(docs, "_digest")
    max_id_col = unused_column_name(docs, "_last_copy")
    text_hash = struct(
        xxhash64("text").alias("high"), xxhash64(lit(1), "text").alias("low")
    )
    hashed_docs = docs.withColumn(digest_col, text_hash)
    text_stats = hashed_docs.groupBy(digest_col).agg(
        F.max("doc_id").alias(max_id_col), count("*").alias("copies")
    )
    duplicates = materialize(text_stats.filter(col("copies") > 1).drop("copies"))
    cleaned = drop_repeated_lines(hashed_docs)
    is_duplicate_fragment = (col("n_dropped") > 0) & (col("doc_id") < col(max_id_col))
    joined = skew_join(cleaned, duplicates, digest_col, spread_by="doc_id")
    return joined.filter(~is_duplicate_fragment.eqNullSafe(True)).drop(
        digest_col, max_id_col
    )


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    trimmed_lines = transform(
        _split_lines(), lambda line: btrim(line, lit(ASCII_WHITESPACE))
    )
    return (
        docs.select(row_key(), "text")
        .select("row", posexplode(trimmed_lines).alias("position", "line"))
        .filter(length("line") >= min_length)
        .withColumn("line", ascii_lower(col("line")))
        .withColumns({"high": xxhash64("line"), "low": xxhash64(lit(1), "line")})
        .drop("line")
    )


def _rebuild_text(docs: DataFrame, found: Column) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), found["positions"]
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return docs.withColumns(
        {
            "text": when(found.isNull(), col("text")).otherwise(
                let(_split_lines(), join_remaining_lines)
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": zeroifnull(array_size(found["positions"])).cast("long"),
        }
    )
