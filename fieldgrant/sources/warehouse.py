"""Versioned output tables, stored as Parquet folders and tracked by a manifest.

A load writes to several tables and must commit atomically, so files are never overwritten. Each
write goes to a new folder, and the load commits by publishing the next manifest version. A load
that fails before committing has no visible effect and can safely be rerun.

    <root>/writes/write=<table>-<uuid>/  immutable Parquet files
    <root>/versions/<number>.json        each table's schema and folders, and the commit's changes

A warehouse supports a single writer and any number of concurrent readers.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, greatest, lit
from pyspark.sql.types import StructType

from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.sources.schemas import LOOKUP_KEYS, REFERENCES, schema_of, table_path
from fieldgrant.workspace import CODEC, new_folder, temporary_steps

log = logging.getLogger(__name__)

# A table is considered fragmented after this many appends since its last compaction.
SCATTERED_FOLDERS = 16

# Tables that are looked up by key have row groups of this size, each with a Bloom filter per key.
LOOKUP_GROUP_ROWS = 1 << 17
BLOOM_FALSE_POSITIVES = 0.0001


@dataclass(frozen=True)
class WriteResult:
    """The result of a single write."""

    table: str
    """The target table, or the first one in a multi-table write."""
    rows: DataFrame
    """Exactly the rows that were written, read back from the output files."""
    count: int
    metrics: dict[str, Any]
    """The requested aggregates, observed during the write."""


class Snapshot:
    """A consistent view of a warehouse's tables."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._manifest["tables"])

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self._manifest["tables"]

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        if not self.has(table):
            raise LookupError(f"the warehouse at {self.root} has no table {table}")
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the table's Parquet folders, which external tools can read directly."""
        return (
            list(self._manifest["tables"][table]["folders"]) if self.has(table) else []
        )

    def adopted_folders(self, table: str) -> list[str]:
        """Return the table's external folders, owned by a data folder and not by this warehouse."""
        return [
            f for f in self.folders(table) if not f.startswith(f"{self.root}/writes/")
        ]

    def is_adopted(self, table: str) -> bool:
        """Return whether the table has external folders (see `adopted_folders`)."""
        return bool(self.adopted_folders(table))

    def sealed_folders(self, table: str) -> list[str]:
        """Return the table's folders produced by a rewrite, which incremental compaction skips."""
        return list(self._manifest["tables"].get(table, {}).get("sealed", []))

    def _recent_folders(self, table: str) -> list[str]:
        excluded = {*self.adopted_folders(table), *self.sealed_folders(table)}
        return [folder for folder in self.folders(table) if folder not in excluded]

    def is_scattered(self, table: str) -> bool:
        """Return whether appends have fragmented the table enough to warrant compaction."""
        return len(self._recent_folders(table)) >= SCATTERED_FOLDERS

    def read(self, table: str) -> DataFrame:
        """Read the table. The DataFrame stays valid and is unaffected by later commits."""
        return self.read_folders(table, self.folders(table))

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders from the current or an earlier version of the table."""
        schema = self.schema(table)
        base_path = f"{self.root}/writes"
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        # External folders may have different partition layouts, so read each one separately.
        managed = [folder for folder in folders if folder.startswith(f"{base_path}/")]
        dfs = [
            self.spark.read.schema(schema).parquet(f)
            for f in sorted({*folders} - {*managed})
        ]
        is_partitioned = bool(self._manifest["tables"][table]["partition_by"])
        if partitioned := [
            folder for folder in managed if is_partitioned and "/destination=" in folder
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*partitioned)
            )
        if unpartitioned := sorted({*managed} - {*partitioned}):
            dfs.append(self.spark.read.schema(schema).parquet(*unpartitioned))
        return union_all(dfs).select(*schema.names)

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table or, if it is missing, return an empty DataFrame like `template_df`."""
        return self.read(table) if self.has(table) else template_df.limit(0)

    def last_batch(self, stream_name: str) -> int:
        """Return the stream's last committed batch id, or -1 if there is none."""
        return self._manifest["batches"].get(stream_name, -1)

    def note(self, name: str, default: Any) -> Any:
        """Return a metadata value committed with the tables, or `default` if it is not set."""
        return self._manifest["notes"].get(name, default)


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which are hidden from others until commit.

    Threads may write to different tables in the same transaction concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, manifest)
        self.changes: dict[str, dict] = {}
        """For each table with data changes, the folders `added` and whether any were `removed`."""

    def adopt(self, data_dir: str, *tables: str) -> None:
        """Create missing tables as shallow clones of input tables, without copying any files."""
        fs = FileSystem(self.spark, str(data_dir))
        source_warehouse = (
            Warehouse(self.spark, data_dir)
            if is_warehouse(self.spark, data_dir)
            else None
        )
        for table in (name for name in tables if not self.has(name)):
            if source_warehouse:
                self._record(
                    table,
                    source_warehouse.schema(table),
                    source_warehouse.folders(table),
                )
            else:
                self._record(
                    table, schema_of(table), [fs.absolute(table_path(data_dir, table))]
                )

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._record(table, StructType.fromDDL(schema), [])

    def highest_id(self, table: str) -> int:
        """Return the high-water mark (at least 0) that new `id` values must exceed.

        Foreign keys are included so that a dangling reference never resolves to a new row. The
        tables are scanned once, and later appends keep the cached value up to date.
        """
        id_columns = {table: "id", **REFERENCES.get(table, {})}
        populated_tables = [name for name in id_columns if self.folders(name)]
        if not (self.has(table) and populated_tables):
            return 0
        entry = self._manifest["tables"][table]
        if "highest_id" not in entry:
            ids = union_all(
                self.read(name).select(id_columns[name]).toDF("id")
                for name in populated_tables
            )
            entry["highest_id"] = ids.agg(greatest(F.max("id"), lit(0))).first()[0]
        return entry["highest_id"]

    def forget(self, table: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its files."""
        self._note_change(table, [])
        self._manifest["tables"].pop(table, None)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        transient_columns: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite the table's data and schema with those of `rows`.

        `transient_columns` apply only to this load. They are returned but left out of the schema.
        """
        folder, result = self._write(table, rows, metrics)
        schema = StructType(
            [field for field in rows.schema if field.name not in transient_columns]
        )
        self._record(table, schema, [folder] if result.count else [])
        log.info("%s: replaced by %d rows", table, result.count)
        return result

    def append(
        self,
        table: str,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        in_place_of: Sequence[str] = (),
    ) -> WriteResult:
        """Append rows to a table, creating it if needed. Rows are cast to the table's schema.

        If `in_place_of` is given, the new folder replaces those folders and is marked as sealed.
        """
        if not self.has(table):
            return self.replace(table, rows, metrics)
        metrics = {**(metrics or {}), **self._id_watch(table)}
        folder, result = self._write(
            table, conform_to_schema(rows, self.schema(table)), metrics
        )
        added = [folder] if result.count else []
        self._swap(table, in_place_of, added, result, seal=bool(in_place_of))
        log.info("%s: %d rows appended", table, result.count)
        return result

    def rewrite(
        self, table: str, folders: Sequence[str], rows: DataFrame, part: str
    ) -> WriteResult:
        """Replace the given folders with `rows`, leaving the rest of the table unchanged.

        `rows` has the table's columns plus the partition column `part`. Each partition is sealed.
        """
        metrics = {"parts": collect_set(part), **self._id_watch(table)}
        folder, result = self._write(
            table, rows.hint("rebalance", part), metrics, [part]
        )
        partitions = [
            f"{folder}/{part}={value}" for value in sorted(result.metrics["parts"])
        ]
        self._swap(table, folders, partitions, result, seal=True)
        log.info(
            "%s: %d folders rewritten with %d rows", table, len(folders), result.count
        )
        return result

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        tables: Mapping[str, StructType],
        metrics: Mapping[str, Column] | None = None,
        append_to: Collection[str] = (),
        partition_by: Sequence[str] = (),
        in_place_of: Collection[str] = (),
        is_balanced: bool = False,
    ) -> WriteResult:
        """Route rows to multiple tables in a single pass, e.g. to split valid rows from rejects.

        Args:
            rows: Input rows, with the columns of all target tables.
            destination: Each row's target table. Rows with any other value go to no table.
            tables: Each target table's schema. Columns missing from `rows` are read as null.
            metrics: Aggregates to observe. Each table's row count is added under its name.
            append_to: Tables to append to. The others are overwritten.
            partition_by: Partition columns. Must be the same for every write to a table.
            in_place_of: Folders to replace, even in the `append_to` tables.
            is_balanced: Whether the input partitions are already well sized and need no shuffle.
        """
        counts = {table: count_if(col("destination") == table) for table in tables}
        partition_columns = ["destination", *partition_by]
        routed = rows.withColumn("destination", destination)
        if partition_by and not is_balanced:
            # Without rebalancing, every task would write a small file to every partition. Adaptive
            # query execution splits large partitions across tasks and coalesces small ones.
            routed = routed.hint("rebalance", *partition_columns)
        folder, result = self._write(
            next(iter(tables)), routed, {**counts, **(metrics or {})}, partition_columns
        )
        for table, schema in tables.items():
            retained = [
                f
                for f in self.folders(table)
                if table in append_to and f not in in_place_of
            ]
            added = [f"{folder}/destination={table}"] if result.metrics[table] else []
            self._record(table, schema, retained + added, partition_by)
            log.info("%s: %d rows written", table, result.metrics[table])
        return result

    def compact(self, table: str, recent_only: bool = False) -> WriteResult:
        """Compact a table into evenly sized files, sorted by its lookup key if it has one.

        The output is sealed. With `recent_only`, compaction is incremental and skips sealed and
        external folders, so no row is written more than twice however often it runs.
        """
        folders = self._recent_folders(table) if recent_only else self.folders(table)
        rows = self.read_folders(table, folders)
        partition_columns = []
        subpath = ""
        if partition_by := self._manifest["tables"][table]["partition_by"]:
            rows = rows.withColumn("destination", lit(table))
            partition_columns = ["destination", *partition_by]
            subpath = f"/destination={table}"
        lookup_keys = LOOKUP_KEYS.get(table)
        output_rows = (
            rows.orderBy(lookup_keys[0])
            if lookup_keys
            else rows.hint("rebalance", *partition_columns)
        )
        folder, result = self._write(
            table, output_rows, self._id_watch(table), partition_columns or None
        )
        compacted = [folder + subpath] if result.count else []
        self._swap(table, folders, compacted, result, seal=True, same_rows=True)
        log.info(
            "%s: %d folders with %d rows compacted", table, len(folders), result.count
        )
        return result

    def set_note(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value to commit with this transaction. None removes it."""
        if value is None:
            self._manifest["notes"].pop(name, None)
        else:
            self._manifest["notes"][name] = value

    def finish_batch(self, stream_name: str, batch_id: int) -> None:
        """Mark the stream's batch as complete in this transaction so replays can be detected."""
        self._manifest["batches"][stream_name] = batch_id

    def _write(
        self,
        table: str,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None,
        partition_by: list[str] | None = None,
    ) -> tuple[str, WriteResult]:
        folder = f"{self.root}/writes/write={table}-{uuid4().hex}"
        observation = Observation()
        observed = rows.observe(
            observation, *alias_columns(_rows=F.count("*"), **(metrics or {}))
        )
        writer = observed.write.options(**_lookup_options(table))
        writer.parquet(folder, partitionBy=partition_by, compression=CODEC)
        metric_values = observation.get
        written_rows = self.spark.read.schema(rows.schema).parquet(folder)
        return folder, WriteResult(
            table, written_rows, metric_values.pop("_rows"), metric_values
        )

    def _id_watch(self, table: str) -> dict[str, Column]:
        """Return the metric that updates `highest_id`, if the table has a cached value."""
        max_id = self._manifest["tables"][table].get("highest_id")
        return (
            {} if max_id is None else {"highest_id": greatest(F.max("id"), lit(max_id))}
        )

    def _swap(
        self,
        table: str,
        old_folders: Sequence[str],
        new_folders: list[str],
        result: WriteResult,
        seal: bool = False,
        same_rows: bool = False,
    ) -> None:
        entry = self._manifest["tables"][table]
        removed = set(old_folders)
        folders = [
            folder for folder in entry["folders"] if folder not in removed
        ] + new_folders
        sealed = [
            folder for folder in self.sealed_folders(table) if folder not in removed
        ]
        if not same_rows:
            self._note_change(table, folders)
        entry.update(folders=folders, sealed=sealed + new_folders if seal else sealed)
        if "highest_id" in result.metrics:
            entry["highest_id"] = result.metrics["highest_id"]
        else:
            entry.pop("highest_id", None)

    def _record(
        self,
        table: str,
        schema: StructType,
        folders: list[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self._note_change(table, folders)
        self._manifest["tables"][table] = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "sealed": sorted(set(folders).intersection(self.sealed_folders(table))),
            "partition_by": list(partition_by),
        }

    def _note_change(self, table: str, folders: Sequence[str]) -> None:
        before = set(self.folders(table))
        after = set(folders)
        if before != after:
            change = self.changes.setdefault(table, {"added": [], "removed": False})
            change["added"] += sorted(after - before)
            change["removed"] |= not before <= after


def _lookup_options(table: str) -> dict[str, object]:
    """Return Parquet write options that let point lookups skip most of the table's row groups."""
    if table not in LOOKUP_KEYS:
        return {}
    # Parquet builds Bloom filters in 12 candidate sizes and keeps the smallest sufficient one.
    bloom_options = {
        "enabled": True,
        "fpp": BLOOM_FALSE_POSITIVES,
        "candidates.number": 12,
    }
    return {
        "parquet.block.row.count.limit": LOOKUP_GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{
            f"parquet.bloom.filter.{name}#{key}": value
            for key in LOOKUP_KEYS[table]
            for name, value in bloom_options.items()
        },
    }


class Warehouse(Snapshot):
    """The committed tables under a root folder.

    Args:
        spark: The Spark session.
        root: The root folder. Defaults to a new one under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root or new_folder(spark, "warehouse"))
        self._files = FileSystem(spark, root)
        super().__init__(spark, self._files.absolute(root), {})
        self.version = self._latest_version()
        self._manifest, _ = self._published(self.version)

    def as_of(self, version: int) -> Snapshot:
        """Return a snapshot of the tables at the given version."""
        return Snapshot(self.spark, self.root, self._published(version)[0])

    def changes_since(self, version: int) -> list[dict[str, dict]]:
        """Return `Transaction.changes` for each later commit. Compaction is not a data change."""
        return [self._published(v)[1] for v in range(version + 1, self.version + 1)]

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Open a transaction that commits changes to any number of tables atomically.

        Raises:
            FileExistsError: Another job has updated the warehouse since it was opened.
        """
        txn = Draft(self.spark, self.root, deepcopy(self._manifest))
        yield txn
        if txn._manifest != self._manifest:
            temp_path = f"{self.root}/drafts/{uuid4()}.json"
            manifest = txn._manifest | {"changes": txn.changes}
            self._files.write_text(temp_path, json.dumps(manifest))
            self._files.publish(temp_path, self._manifest_path(self.version + 1))
            self.version += 1
            self._manifest = txn._manifest

    @contextmanager
    def step(self) -> Iterator[Draft]:
        """Open an incremental transaction that compacts fragmented tables and clears temp files."""
        with temporary_steps(self.spark), self.update() as txn:
            yield txn
            for table in filter(txn.is_scattered, txn.changes):
                txn.compact(table, recent_only=True)

    def _published(self, version: int) -> tuple[dict, dict]:
        """Read the manifest and changes of a committed version."""
        manifest = (
            json.loads(self._files.read_text(self._manifest_path(version)))
            if version
            else {}
        )
        changes = manifest.pop("changes", {})
        return {"tables": {}, "batches": {}, "notes": {}} | manifest, changes

    def _latest_version(self) -> int:
        """Binary-search the consecutive versions, to avoid listing a stream's many manifests."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = next(filter(is_missing, (4**power for power in count())))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is the root of a warehouse with at least one commit."""
    return FileSystem(spark, str(folder)).exists(f"{folder}/versions")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    target_types = {field.name: field.dataType for field in schema}
    casts = {
        name: (col(name) if name in source_types else lit(None)).cast(data_type)
        for name, data_type in target_types.items()
        if source_types.get(name) != data_type
    }
    return rows.withColumns(casts).select(*schema.names)
