"""Ingestion of raw CSV files into `feed_records`, the input to the staging loads."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from fieldgrant.functions.text import fill_null
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.ordering import with_running_total
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.sources.feeds import FEEDS
from fieldgrant.sources.files import list_files, read_records
from fieldgrant.sources.framing import Framing
from fieldgrant.sources.keyed import find_folders_with_keys
from fieldgrant.sources.ledger import LEDGER, ChangedInputError
from fieldgrant.sources.records import split_record, with_cells
from fieldgrant.sources.schemas import SCHEMAS
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse
from fieldgrant.workspace import materialize

log = logging.getLogger(__name__)

RECORDS = "feed_records"
RECEIVED_FILES = "received_files"
QUARANTINE = "quarantine_files"

RECORD_SCHEMA = (
    f"{SCHEMAS[RECORDS]}, position bigint, first_line bigint, line_count bigint"
)
FILE_SCHEMA = """
    feed string, file_name string, size bigint, modified timestamp, records bigint,
    malformed bigint, lines bigint"""
QUARANTINE_SCHEMA = """
    feed string, file_name string, position bigint, first_line bigint, line_count bigint,
    record_id bigint, line string"""

FILE_KEY = ["feed", "file_name"]


def ingest_files(
    warehouse: Warehouse,
    path: str,
    feed: str | Column,
    record_separator: str | None = None,
    framing: Framing = Framing.CHECKED,
) -> DataFrame:
    """Ingest new and modified files under a path into `feed_records`, in order of arrival.

    Files are tracked by path, size and modification time. A modified file's records are replaced;
    unchanged records keep their ids so they are not loaded twice. Malformed records are also
    written to `quarantine_files` with their file, position and line number. A line with an
    unclosed quote becomes a single malformed record and does not affect other records.

    Args:
        warehouse: The target warehouse.
        path: A file, directory or glob. Each file begins with its own header.
        feed: The feed name, or an expression that derives it from `file_name`.
        record_separator: See `read_records`. By default, line breaks within quotes are preserved.
        framing: See `read_records`. With `SALVAGE`, malformed records go only to quarantine.

    Returns:
        One row per file ingested so far, with its counts of `records`, `malformed` records and
        the `lines` that its records span.

    Raises:
        ChangedInputError: A record already loaded as a grant was removed or changed in its file.
    """
    spark = warehouse.spark
    source_files = list_files(spark, path).withColumn("feed", lit(feed))
    with warehouse.step() as draft:
        draft.create(RECORDS, RECORD_SCHEMA)
        draft.create(RECEIVED_FILES, FILE_SCHEMA)
        draft.create(QUARANTINE, QUARANTINE_SCHEMA)
        ingested_files = draft.read(RECEIVED_FILES)
        pending_files = materialize(
            source_files.join(ingested_files, source_files.columns, "left_anti")
        )
        if not pending_files.isEmpty():
            raw_records = read_records(
                spark, path, record_separator, pending_files, framing
            )
            records = _assign_record_ids(draft, raw_records, pending_files)
            if not pending_files.join(ingested_files, FILE_KEY, "left_semi").isEmpty():
                records = _replace_file_records(
                    draft, records, pending_files.select(*FILE_KEY)
                )
            _write(
                draft,
                records,
                pending_files,
                keep_malformed=framing is not Framing.SALVAGE,
            )
    return warehouse.read(RECEIVED_FILES)


def read_ingested_cells(snapshot: Snapshot) -> DataFrame:
    """Return each ingested record's `feed`, `file_name`, `position` and parsed `cells`.

    `cells` is null unless the record is `well_formed`: valid CSV with as many cells as its header.
    """
    parsed = with_cells(snapshot.read(RECORDS), array_size)
    cells = when(col("well_formed"), col("cells")).alias("cells")
    return parsed.select(*FILE_KEY, "position", "well_formed", cells)


def read_salvaged_lines(snapshot: Snapshot) -> DataFrame:
    """Return the outcome of every non-header line in files ingested with `SALVAGE`.

    Each row covers `line_count` lines starting at `first_line`, and is either an `accepted` record
    with its `cells` or a single quarantined `raw_line`.
    """
    location_cols = (*FILE_KEY, "first_line", "line_count")
    accepted_cols = alias_columns(accepted=lit(True), cells=split_record(col("line")))
    quarantined_cols = alias_columns(accepted=lit(False), raw_line=col("line"))
    projections = (RECORDS, accepted_cols), (QUARANTINE, quarantined_cols)
    return union_all(
        snapshot.read(table).select(*location_cols, *cols)
        for table, cols in projections
    )


def _assign_record_ids(draft: Draft, records: DataFrame, files: DataFrame) -> DataFrame:
    """Add `feed`, `received_at` and a `record_id` above the high-water mark of assigned ids."""
    last_id = draft.note(RECORDS, None)
    if last_id is None:
        last_id = draft.read(RECORDS).agg(fill_null(F.max("record_id"), 0)).first()[0]
    # The unpartitioned window is safe because its input has only one row per file.
    running_count = F.sum("count").over(Window.orderBy("modified", "file_name"))
    id_ranges = files.join(records.groupBy("file_name").count(), "file_name").select(
        *FILE_KEY,
        col("modified").cast("timestamp_ntz").alias("received_at"),
        *alias_columns(
            id_before=last_id + running_count - col("count"),
            last_id=last_id + running_count,
        ),
    )
    id_ranges = materialize(id_ranges)
    draft.set_note(
        RECORDS, id_ranges.agg(fill_null(F.max("last_id"), last_id)).first()[0]
    )
    joined = skew_join(records, id_ranges, "file_name", "inner", "position")
    return joined.withColumn("record_id", col("id_before") + col("position"))


def _replace_file_records(
    draft: Draft, records: DataFrame, files: DataFrame
) -> DataFrame:
    """Delete the files' existing records and reuse their ids for identical incoming records.

    Only folders that contain rows from these files are rewritten.
    """
    affected_folders = {
        t: find_folders_with_keys(draft, t, files)
        for t in (RECORDS, QUARANTINE, RECEIVED_FILES)
    }

    def filter_by_files(table: str, how: str) -> DataFrame:
        salt_column = "file_name" if table == RECEIVED_FILES else "record_id"
        return skew_join(
            draft.read_folders(table, affected_folders[table]),
            files,
            FILE_KEY,
            how,
            salt_column,
        )

    old_records = filter_by_files(RECORDS, "left_semi")
    old_ids = (
        _with_duplicate_index(old_records)
        .withColumnRenamed("record_id", "old_id")
        .drop("position")
    )
    join_keys = [*FILE_KEY, "digest", "preceding"]
    id_mapping = materialize(
        _with_duplicate_index(records).join(old_ids, join_keys, "full")
    )

    if draft.has(LEDGER):
        table_by_feed = create_map(
            *(lit(name) for feed in FEEDS for name in (feed.name, feed.table))
        )
        ledger_key = alias_columns(source=table_by_feed[col("feed")], id=col("old_id"))
        removed = id_mapping.filter(isnull("position")).select("file_name", *ledger_key)
        grant_entries = draft.read(LEDGER).filter(isnotnull("beneficio_id"))
        if conflict := removed.join(grant_entries, ["source", "id"]).first():
            raise ChangedInputError(
                f"{conflict.file_name} no longer has record {conflict.id}, which has become a grant"
            )
    for table in filter(affected_folders.get, affected_folders):
        draft.append(
            table,
            filter_by_files(table, "left_anti"),
            in_place_of=affected_folders[table],
        )
    with_old_ids = records.join(
        id_mapping.select("record_id", "old_id").dropna(), "record_id", "left"
    )
    return with_old_ids.withColumn("record_id", coalesce("old_id", "record_id"))


def _with_duplicate_index(records: DataFrame) -> DataFrame:
    """Return each record's `digest` and the number of duplicates `preceding` it in its file.

    A sheet can end in millions of identical blank lines, so they are counted in blocks to avoid
    skew.
    """
    digest = sha2(to_json(struct("header", "line")), 256)
    hashed = records.select(
        *FILE_KEY, "position", "record_id", *alias_columns(digest=digest, one=lit(1))
    )
    return with_running_total(hashed, "position", "one", [*FILE_KEY, "digest"]).drop(
        "one", "overall"
    )


def _write(
    draft: Draft, records: DataFrame, files: DataFrame, keep_malformed: bool
) -> None:
    schema = StructType.fromDDL(RECORD_SCHEMA)
    well_formed = col("well_formed")
    destination = when(well_formed | keep_malformed, RECORDS).otherwise("nowhere")
    rows = records.select(*schema.names, well_formed)
    records_result = draft.route(
        rows, destination, {RECORDS: schema}, append_to=[RECORDS]
    )
    quarantine_result = draft.append(
        QUARANTINE, records_result.rows.filter(~well_formed)
    )
    counts = alias_columns(
        records=count("*"), malformed=count_if(~well_formed), lines=F.sum("line_count")
    )
    file_stats = files.join(
        records_result.rows.groupBy(*FILE_KEY).agg(*counts), FILE_KEY, "left"
    )
    files_result = draft.append(RECEIVED_FILES, file_stats.fillna(0))
    log.info(
        "%d files: %d records, %d malformed",
        files_result.count,
        records_result.count,
        quarantine_result.count,
    )
