"""File readers for raw CSV records and the JSON crop catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    regexp_replace,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from fieldgrant.operators.dedupe import first_non_null
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.sources.framing import (
    Framing,
    classify_lines,
    assign_record_positions,
    strip_carriage_return,
)
from fieldgrant.sources.lookups import CROP_ATTRIBUTES, CROP_SCHEMA
from fieldgrant.sources.records import quote_carriage_returns
from fieldgrant.workspace import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file_name`, `size` and `modified` for a path or glob without opening any files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path AS file_name",
        "length AS size",
        "modificationTime AS modified",
    )


def read_records(
    spark: SparkSession,
    path: str,
    record_separator: str | None = None,
    files_df: DataFrame | None = None,
    framing: Framing = Framing.CHECKED,
) -> DataFrame:
    """Read unparsed records from the UTF-8 CSV files under a path or glob.

    A record ends at an unquoted LF or CRLF. Spark's CSV reader would need one task per file for
    multiline records, and an unclosed quote would consume the following lines. This reader handles
    each file block independently, and returns a line on its own if it starts no valid record.

    Args:
        spark: The Spark session.
        path: A file, a folder or a glob.
        record_separator: If set, split records on this separator regardless of quoting.
        files_df: If set, read only these files, given as rows of `list_files`.
        framing: The strategy for grouping lines into multiline records.

    Returns:
        One row per data record: `file_name`, the file's `header`, the record as `line`, its 1-based
        `position`, `first_line`, `line_count` and `well_formed`. In well-formed records, cells
        containing a bare carriage return are quoted.
    """
    text_df = spark.read.text(
        path, lineSep=record_separator or "\n", recursiveFileLookup=True
    )
    if files_df is not None:
        min_modified = files_df.agg(F.min(unix_micros("modified"))).first()[0]
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(min_modified)
        )
        text_df = text_df.filter(is_recent)
    # Only the order of these IDs within a block matters, and that is stable across retries.
    lines_df = text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS number",
    )
    if files_df is not None:
        lines_df = skew_join(
            lines_df, files_df.select("file_name"), "file_name", "left_semi", "block"
        )
    stripped_line = (
        col("line") if record_separator else strip_carriage_return(col("line"))
    )
    classified_df = materialize(classify_lines(lines_df, stripped_line))
    positioned_df = assign_record_positions(
        classified_df, None if record_separator else framing
    )

    records_df = _assemble_records(positioned_df).withColumn("line", stripped_line)
    header = quote_carriage_returns(regexp_replace("line", f"^{BYTE_ORDER_MARK}", ""))
    header_columns = alias_columns(header=header, header_commas=col("commas"))
    headers_df = materialize(
        records_df.filter(col("position") == 0).select("file_name", *header_columns)
    )
    with_header_df = skew_join(
        records_df.filter(col("position") > 0),
        headers_df,
        "file_name",
        "inner",
        "position",
    )
    well_formed = coalesce(col("commas") == col("header_commas"), lit(False))
    line = when(well_formed, quote_carriage_returns(col("line"))).otherwise(col("line"))
    validated_df = with_header_df.withColumns(
        {"line": line, "well_formed": well_formed}
    )
    return validated_df.drop("commas", "header_commas")


def _assemble_records(positioned_df: DataFrame) -> DataFrame:
    """Group lines into records by position. `commas` is the delimiter count, or null if invalid."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    line_comma_count = when(col("continues"), col("more_commas")).otherwise(
        col("commas")
    )
    aggregations = alias_columns(
        line=array_join(sorted_lines, "\n"),
        first_line=F.min("line_no"),
        line_count=count("*"),
        commas=F.sum(line_comma_count),
    )
    multiline_df = materialize(
        positioned_df.filter("is_spanned")
        .groupBy("file_name", "position")
        .agg(*aggregations)
    )
    comma_count = when(col("is_whole"), col("commas"))
    single_line_df = positioned_df.filter(~col("is_spanned"))
    return multiline_df.union(
        single_line_df.select(
            "file_name", "position", "line", "line_no", lit(1), comma_count
        )
    )


def read_catalogue_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Merge JSON files that map crop codes to attributes into rows of `catalogo_cultivos`.

    Each attribute takes its first non-null value in `paths` order.
    """
    crops = from_json(
        "value", f"map<string, struct<{CROP_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    entries_df = union_all(
        spark.read.text(path, wholetext=True).select(
            lit(precedence).alias("precedence"),
            explode(crops).alias("codigo", "attributes"),
        )
        for precedence, path in enumerate(paths)
    )
    merged_attributes = (
        first_non_null(f"attributes.{name}", "precedence").alias(name)
        for name in CROP_ATTRIBUTES
    )
    return entries_df.groupBy("codigo").agg(
        to_json(struct(*merged_attributes)).alias("atributos")
    )
