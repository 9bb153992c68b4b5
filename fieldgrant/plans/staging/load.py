"""Load feed records into the staging tables and quarantine those that cannot be parsed."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when
from pyspark.sql.types import StructType

from fieldgrant.operators.reshape import explode_named_rows, union_all
from fieldgrant.sources import feeds
from fieldgrant.sources.feeds import OUTCOMES, STAGED, Feed, parse_feed
from fieldgrant.sources.ledger import LEDGER
from fieldgrant.sources.records import distinct_headers
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse, WriteResult
from fieldgrant.workspace import materialize, run_concurrently, temporary_steps

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "id bigint, file_name string, line string, reject_reason string"

# A full refresh that stages fewer rows than this is probably missing a file.
MIN_STAGED_ROWS = 30_000


class LowVolumeError(RuntimeError):
    """Raised when a full refresh stages fewer rows than the expected minimum."""


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions that count parsed records by outcome."""
    return {outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES}


def split_by_feed(
    records: DataFrame, selected_feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame]:
    """Return the selected feeds' records and their distinct headers.

    The records are materialized and partitioned by feed, so each feed scans only its own partition.
    """
    feed_records = records.filter(
        col("feed").isin([feed.name for feed in selected_feeds])
    )
    partitioned = materialize(feed_records, partition_by=["feed"])
    return partitioned, distinct_headers(partitioned)


def staged_feeds(snapshot: Snapshot, table: str) -> list[Feed]:
    """List the feeds loaded into a staging table; empty if it is missing or externally built."""
    return [
        feed for feed in feeds.FEEDS if feed.name in snapshot.note(f"{table}/feeds", [])
    ]


def stage_feed(
    draft: Draft,
    records: DataFrame,
    feed: Feed,
    append: bool = False,
    headers: DataFrame | None = None,
) -> WriteResult:
    """Parse a feed once and write its staging and quarantine tables. Staged rows start unprocessed.

    Returns:
        All parsed records, including blank ones, with the counts per outcome as metrics.

    Raises:
        ValueError: The record ids could collide with the ids of an externally built table.
    """
    if draft.is_adopted(feed.table) and _has_retained_ids(draft, feed.table, append):
        raise ValueError(
            f"{feed.table} has ids that are no record ids; stage into a new warehouse"
        )
    parsed = parse_feed(records, feed, headers).withColumn("processed", lit(False))
    destination = (
        when(col("outcome") == STAGED, feed.table)
        .when(isnotnull("reject_reason"), feed.quarantine_table)
        .otherwise("nowhere")
    )
    schemas = {
        feed.table: StructType.fromDDL(feed.schema),
        feed.quarantine_table: StructType.fromDDL(QUARANTINE_SCHEMA),
    }
    result = draft.route(
        parsed, destination, schemas, outcome_counts(), schemas if append else ()
    )
    existing_feeds = staged_feeds(draft, feed.table) if append else []
    draft.set_note(
        f"{feed.table}/feeds", sorted({f.name for f in (*existing_feeds, feed)})
    )
    log.info(
        "%s: %s", feed.name, {outcome: result.metrics[outcome] for outcome in OUTCOMES}
    )
    return result


def _has_retained_ids(draft: Draft, table: str, append: bool) -> bool:
    """Return whether existing staging ids would remain in the table or the ledger after a load."""
    if append:
        return not draft.read(table).isEmpty()
    return (
        draft.has(LEDGER)
        and not draft.read(LEDGER).filter(col("source") == table).isEmpty()
    )


def refresh_staging(
    warehouse: Warehouse,
    records: DataFrame,
    sheets: Sequence[Feed] = feeds.SHEETS,
    min_staged_rows: int = MIN_STAGED_ROWS,
    stop_on_low_volume: bool = False,
) -> list[WriteResult]:
    """Overwrite the sheets' staging tables concurrently and check the total row count.

    Raises:
        ExceptionGroup: Some feeds failed. Their tables are unchanged; the others are committed.
        LowVolumeError: Too few rows were staged and `stop_on_low_volume` is set. Nothing is
            committed.
    """
    failures: list[Exception] = []

    def try_stage_feed(draft: Draft, feed: Feed) -> WriteResult | None:
        try:
            return stage_feed(draft, partitioned, feed, headers=headers)
        except Exception as exc:
            exc.add_note(f"while staging feed {feed.name}")
            failures.append(exc)
            return None

    with temporary_steps(warehouse.spark), warehouse.update() as draft:
        partitioned, headers = split_by_feed(records, sheets)
        results = run_concurrently(
            draft.spark, *(partial(try_stage_feed, draft, feed) for feed in sheets)
        )
        successful_loads = [result for result in results if result]
        staged_count = sum(result.metrics[STAGED] for result in successful_loads)
        message = f"{staged_count} rows staged, at least {min_staged_rows} expected"
        if staged_count >= min_staged_rows:
            log.info("volume gate passed: %s", message)
        elif stop_on_low_volume and not failures:
            raise LowVolumeError(message)
        else:
            log.warning("volume gate failed: %s", message)
    if failures:
        raise ExceptionGroup("some feeds could not be staged", failures)
    return successful_loads


def load_all_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_staged_rows: int = MIN_STAGED_ROWS,
) -> DataFrame:
    """Refresh the four programs' staging tables and report record counts by outcome.

    Returns one row per feed with its malformed, blank, rejected and staged counts. `volume_ok` is
    true if the four feeds together staged at least the `min_staged_rows` expected of a full load.
    """
    records = read_table(spark, data_dir, "feed_records")
    warehouse = Warehouse(spark, warehouse_dir)
    results = refresh_staging(warehouse, records, min_staged_rows=min_staged_rows)

    def count_outcomes(feed: Feed) -> dict[str, Column]:
        outcome = when(col("feed") == feed.name, col("outcome"))
        return {
            "records": count(outcome),
            **{name: count_if(outcome == name) for name in OUTCOMES},
        }

    report = {feed.name: count_outcomes(feed) for feed in feeds.SHEETS}
    volume_ok = reduce(add, (row[STAGED] for row in report.values())) >= min_staged_rows
    rows = {name: {**row, "volume_ok": volume_ok} for name, row in report.items()}
    outcomes = union_all(result.rows.select("feed", "outcome") for result in results)
    return outcomes.select(explode_named_rows("feed", rows))


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    append: bool = False,
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_table(spark, data_dir, "feed_records")
    if append:
        for table in filter(warehouse.has, (feed.table, feed.quarantine_table)):
            loaded_ids = warehouse.read(table).select(col("id").alias("record_id"))
            records = records.join(loaded_ids, "record_id", "left_anti")
    with temporary_steps(warehouse.spark), warehouse.update() as draft:
        stage_feed(draft, records, feed, append)
    return warehouse


def _load_sheet(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, sheet: Feed
) -> DataFrame:
    staged = _load_feed(spark, data_dir, warehouse_dir, sheet).read(sheet.table)
    return staged.select("id", *sheet.columns, "processed")


def seed_sheet_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the seed staging table from the seed sheet and return it.

    Text is not trimmed and unparseable numbers become null. Records with a non-empty but invalid
    delivery date are quarantined.
    """
    return _load_sheet(spark, data_dir, warehouse_dir, feeds.SEED_SHEET)


def fertilizer_sheet_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the fertilizer staging table from the fertilizer sheet and return it.

    Ambiguous dates are parsed day first. Files without a year column get the default campaign year.
    Records still missing a name or a year are quarantined.
    """
    return _load_sheet(spark, data_dir, warehouse_dir, feeds.FERTILIZER_SHEET)


def plant_sheet_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the cacao plant staging table from the plant sheet and return it.

    Exported formulas become null, the unit price may use a decimal comma, and the delivery date
    may include a time. Only malformed records are quarantined.
    """
    return _load_sheet(spark, data_dir, warehouse_dir, feeds.PLANT_SHEET)


def mechanization_sheet_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mechanization staging table from its sheet and return it.

    Exported formulas become null. Files without a year column get the default campaign year.
    Records still missing a name or a year are quarantined.
    """
    return _load_sheet(spark, data_dir, warehouse_dir, feeds.MECHANIZATION_SHEET)


def seed_csv_to_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Load the legacy seed export, quarantining records with an unparseable number or date.

    Returns the union of the staged and quarantined rows; the latter have only `id` and
    `reject_reason` set. With `append`, existing rows are kept and only new records are added.
    """
    feed = feeds.SEED_EXPORT
    warehouse = _load_feed(spark, data_dir, warehouse_dir, feed, append)
    rejected = warehouse.read(feed.quarantine_table).select("id", "reject_reason")
    return union_all([rejected, warehouse.read(feed.table).select("id", *feed.columns)])


def fertilizer_csv_to_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Load the legacy fertilizer export into its own staging table and return the table.

    The export has one area and one price, which populate two columns each, and the year is derived
    from the delivery date. Records with an unparseable number or date are quarantined. With
    `append`, existing rows are kept and only new records are added.
    """
    feed = feeds.FERTILIZER_EXPORT
    warehouse = _load_feed(spark, data_dir, warehouse_dir, feed, append)
    return warehouse.read(feed.table).drop("processed", "error_message")
