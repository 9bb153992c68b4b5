"""Shared streaming utilities: a file source, exactly-once writes, and incremental table reads."""

import hashlib
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from fieldgrant.operators.batching import ROWS_PER_BATCH, IdRange, compute_id_ranges
from fieldgrant.operators.joins import matching, prefilter_by_keys
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.sources.files import list_files
from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.sources.ledger import ChangedInputError, with_fingerprint
from fieldgrant.sources.schemas import SCHEMAS, table_path
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Warehouse, is_warehouse
from fieldgrant.workspace import temporary_steps

Trigger = Mapping[str, object]
"""Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "5 minutes"}."""

AVAILABLE_NOW: Trigger = {"availableNow": True}

# A table is streamed in at least MIN_BATCHES batches, or id ranges if it has too few files. Batch
# size is capped per core, although a single file may exceed the cap.
MIN_BATCHES = 3
MAX_BATCH_BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True)
class Schedule:
    """Trigger and commit settings for a streaming query."""

    trigger: Trigger = field(default_factory=lambda: AVAILABLE_NOW)
    source: str = "inbox"
    """Distinguishes the checkpoints of streams that write to the same tables."""
    max_rows: int = ROWS_PER_BATCH
    """Batches with more rows than this are committed in ascending id ranges."""
    min_steps: int = 1
    """The minimum number of id ranges per batch."""


class _Stock(NamedTuple):
    edition: int
    """The source version, incremented whenever a previously seen file is modified."""
    files: int
    bytes: int


def read_inbox(
    spark: SparkSession, inbox: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files from a folder or glob, using the table's schema.

    `options` are passed to Spark's file source, e.g. maxBytesPerTrigger.
    """
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(inbox)


def changed_row_error(row_id: int) -> ChangedInputError:
    """Build the error for a row id that was redelivered with different content."""
    return ChangedInputError(
        f"row {row_id} was streamed before with other content; "
        "give new rows new ids, or stream into a new warehouse"
    )


def write_exactly_once(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_rows: Callable[[Draft, DataFrame], object],
    schedule: Schedule | None = None,
    key: str = "id",
    consume_state: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the warehouse, one id range per transaction.

    Spark replays the last batch after a failure. The batch id and each range's high-water mark are
    committed with the data, so the query resumes after the last committed range. This requires the
    checkpoint to stay with the warehouse, so it is stored under the warehouse root.

    Each row's id and `fingerprint` are recorded in `<name>_receipts`. Duplicate rows are dropped,
    and a known id with different content fails the query with `ChangedInputError`.

    Args:
        stream: The input stream. If it has no fingerprint, one is computed over all columns.
        warehouse: The target warehouse.
        name: The job name.
        write_rows: Callback that writes the rows of one id range.
        schedule: Trigger and commit settings. By default the query runs until it has caught up.
        key: A bigint column that identifies a row.
        consume_state: Callback for queries that track ids in Spark's state store, not in receipts.
            It must evaluate the whole batch to commit the state, and return the materialized rows.
    """
    schedule = schedule or Schedule()
    checkpoint = f"{name}/{schedule.source}"
    high_water_mark_key = f"{checkpoint}/high_water_mark"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(warehouse.spark):
            if consume_state:
                batch = consume_state(batch)
            if batch_id <= warehouse.last_batch(checkpoint):
                return
            if (last_id := warehouse.note(high_water_mark_key, None)) is not None:
                batch = batch.filter(col(key) > last_id)
            id_ranges = compute_id_ranges(
                batch, schedule.max_rows, schedule.min_steps, key
            )
            # Process empty batches too, so that the output tables are created.
            for id_range in id_ranges or [IdRange(batch, key, 0, -1, 0, 0)]:
                with warehouse.step() as txn:
                    write_rows(
                        txn,
                        (
                            id_range.rows
                            if consume_state
                            else _deduplicate_and_write_receipts(txn, id_range, name)
                        ),
                    )
                    txn.set_note(
                        high_water_mark_key,
                        id_range.last_id if id_range.remaining else None,
                    )
                    if not id_range.remaining:
                        txn.finish_batch(checkpoint, batch_id)

    if consume_state is None:
        stream = with_fingerprint(stream)
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update" if consume_state else "append")
        .option("checkpointLocation", f"{warehouse.root}/streams/{checkpoint}")
        .trigger(**schedule.trigger)
        .start()
    )


def _deduplicate_and_write_receipts(
    txn: Draft, id_range: IdRange, name: str
) -> DataFrame:
    """Write receipts for the range's unseen ids and return their rows, deduplicated.

    Existing receipts are read only within the range, and skipped if it starts above their max id.
    """
    receipts_table = f"{name}_receipts"
    key = id_range.key
    rows = id_range.rows
    fingerprint_dfs = [rows.select(key, "fingerprint", lit(True).alias("is_incoming"))]
    max_seen_id = txn.note(receipts_table, id_range.first_id - 1)
    if id_range.first_id <= max_seen_id:
        receipts = txn.read(receipts_table).filter(
            col(key).between(id_range.first_id, id_range.last_id)
        )
        fingerprint_dfs.append(prefilter_by_keys(receipts, rows, key))
    by_id = (
        union_all(fingerprint_dfs)
        .groupBy(key)
        .agg(
            *alias_columns(
                fingerprint=F.min("fingerprint"),
                has_changed=F.min("fingerprint") != F.max("fingerprint"),
                copies=count("is_incoming"),
                is_new=count("is_incoming") == count("*"),
            )
        )
    )
    observation = Observation()
    metrics = alias_columns(
        changed=F.min(when(col("has_changed"), col(key))),
        rows=F.sum("copies"),
        repeated=count_if(col("is_new") & (col("copies") > 1)),
    )
    new_ids = (
        by_id.observe(observation, *metrics).filter("is_new").select(key, "fingerprint")
    )
    result = txn.append(receipts_table, new_ids)
    if observation.get["changed"] is not None:
        raise changed_row_error(observation.get["changed"])
    txn.set_note(receipts_table, max(max_seen_id, id_range.last_id))
    if result.count == observation.get["rows"]:
        return rows
    new_rows = matching(rows, result.rows, key)
    return new_rows.dropDuplicates([key]) if observation.get["repeated"] else new_rows


def stream_table(
    warehouse: Warehouse,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    max_rows: int = ROWS_PER_BATCH,
) -> None:
    """Stream a table's files in place, in bounded batches, until the stream has caught up.

    An interrupted run resumes where it stopped, and later runs pick up new files. If a file has
    been rewritten, its source is read again and the load skips rows it has already processed.

    Args:
        warehouse: The target warehouse.
        data_dir: The source data folder or warehouse.
        table: The source table, stored as a file, a folder of files, or a partitioned folder.
        start: Callback that starts the query, given a stream and a `schedule`.
        max_rows: The maximum number of rows per commit.

    Raises:
        ChangedInputError: A previously streamed id now has different content.
    """
    spark = warehouse.spark
    for location, pattern in _sources(warehouse, data_dir, table).items():
        source = f"{table}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        stats = _collect_source_stats(warehouse, source, pattern)
        max_batch_bytes = (
            MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        batch_bytes = min(math.ceil(stats.bytes / MIN_BATCHES), max_batch_bytes)
        # By default Spark would ignore late-arriving files with timestamps over a week old.
        stream = read_inbox(
            spark, pattern, table, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        min_steps = math.ceil(MIN_BATCHES / stats.files)
        schedule = Schedule(
            AVAILABLE_NOW, f"{source}_{stats.edition}", max_rows, min_steps
        )
        try:
            start(stream, schedule=schedule).awaitTermination()
        except StreamingQueryException as exc:
            # Only the text of an exception raised in foreachBatch propagates through the JVM.
            if error_match := re.search(
                f"{ChangedInputError.__name__}: (.*)", str(exc)
            ):
                raise ChangedInputError(error_match[1]) from exc
            raise


def _sources(warehouse: Warehouse, data_dir: str, table: str) -> dict[str, str]:
    """Map the stable path of each of the table's source locations to its current file glob."""
    spark, locations, sources = warehouse.spark, [table_path(data_dir, table)], {}
    if is_warehouse(spark, data_dir):
        source_warehouse = Warehouse(spark, data_dir)
        base_path = f"{source_warehouse.root}/writes"
        locations = [
            folder
            for folder in source_warehouse.folders(table)
            if not folder.startswith(base_path)
        ]
        if managed := [
            folder
            for folder in source_warehouse.folders(table)
            if folder not in locations
        ]:
            sources[base_path] = _build_glob(base_path, managed)
    for location in locations:
        fs = FileSystem(spark, location)
        path = fs.absolute(location)
        # Spark's file source requires a folder or a glob, so wrap a single file in a glob.
        sources[path] = (
            path if fs.is_folder(path) else _build_glob(path.rpartition("/")[0], [path])
        )
    rows = read_table(spark, data_dir, table)
    if sources and rows.inputFiles():
        return sources
    # A table with no files still needs one empty batch, so that the output tables are created.
    placeholder_path = f"{warehouse.root}/streams/blank/{table}"
    rows.limit(0).write.mode("ignore").parquet(placeholder_path)
    return {placeholder_path: placeholder_path}


def _build_glob(parent: str, paths: Sequence[str]) -> str:
    escaped_paths = (
        re.sub(r"[][{},*?\\]", r"\\\g<0>", path.removeprefix(f"{parent}/"))
        for path in paths
    )
    return f"{parent}/{{{','.join(escaped_paths)}}}"


def _collect_source_stats(warehouse: Warehouse, source: str, pattern: str) -> _Stock:
    listing_table = f"followed_{source}"
    with warehouse.update() as txn:
        listing = txn.replace(
            listing_table, list_files(txn.spark, pattern), {"bytes": F.sum("size")}
        )
        if warehouse.has(listing_table):
            stale_entries = warehouse.read(listing_table).join(
                listing.rows, listing.rows.columns, "left_anti"
            )
            if not stale_entries.join(listing.rows, "file_name", "left_semi").isEmpty():
                txn.set_note(listing_table, txn.note(listing_table, 0) + 1)
    return _Stock(
        warehouse.note(listing_table, 0),
        listing.count or 1,
        listing.metrics["bytes"] or 1,
    )
