"""Incremental reads of the changes to a table since a job last read it.

A job commits a bookmark atomically with its output, so it processes every change exactly once,
even if interrupted. For warehouse-managed files the bookmark is a version, since each version lists
the folders it added. For external files it is a digest of paths, sizes and modification times.

The warehouse retains rewritten folders, so updated and deleted rows can also be detected there by
diffing those folders against their replacements.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from fieldgrant.operators.reshape import union_all
from fieldgrant.programs import program_tag
from fieldgrant.sources.filesystem import FileStatus, FileSystem
from fieldgrant.sources.schemas import schema_of, table_path
from fieldgrant.sources.warehouse import (
    Draft,
    Snapshot,
    Warehouse,
    conform_to_schema,
    is_warehouse,
)


@dataclass(frozen=True)
class Changes:
    """The changes to a table since a bookmark. Falsy if there are none."""

    everything: DataFrame
    """All rows of the table."""
    rows: DataFrame
    """Rows that were inserted or may have been updated."""
    is_empty: bool = False
    only_added: bool = False
    """Whether the change is append-only, with existing rows unchanged. False on the first read."""
    replaced: DataFrame | None = None
    """After a rewrite, the previous rows that `rows` replaced, if they are still readable."""

    def __bool__(self) -> bool:
        return not self.is_empty

    @property
    def is_traced(self) -> bool:
        """Whether `differing` also captures every deleted row."""
        return self.only_added or self.replaced is not None

    def differing(self, *columns: str) -> DataFrame:
        """Return the values of `columns` for inserted and deleted rows.

        An update counts as a delete plus an insert. Rows that a rewrite only copied, or changed
        only in other columns, cancel out.
        """
        if self.replaced is None:
            return self.rows.select(*columns)
        signed_df = union_all(
            df.select(*columns, lit(sign).alias("_sign"))
            for df, sign in ((self.rows, 1), (self.replaced, -1))
        )
        net_counts_df = signed_df.groupBy(*columns).agg(
            F.sum("_sign").alias("_balance")
        )
        return net_counts_df.filter(col("_balance") != 0).select(*columns)


class ChangeReader:
    """Incremental reader that tracks one job's bookmarks for a data folder or warehouse.

    Args:
        tables: The warehouse that the job writes to.
        job_name: The name under which the bookmarks are stored.
        data_dir: The source data folder or warehouse.
        settings: Any other settings the output depends on. Changing them triggers a full reload.
    """

    def __init__(
        self, tables: Snapshot, job_name: str, data_dir: str, settings: object = None
    ):
        self._spark = tables.spark
        self._data_dir = data_dir
        self._note = _bookmarks_key(job_name)
        self._context = (
            f"{FileSystem(tables.spark, data_dir).absolute(data_dir)} {settings}"
        )
        saved_state = tables.note(self._note, {})
        self._old = (
            saved_state["tables"] if saved_state.get("context") == self._context else {}
        )
        self._new: dict[str, dict] = {}
        self._origin = None
        if is_warehouse(tables.spark, data_dir):
            self._origin = Warehouse(tables.spark, data_dir)
            self._updates_since = cache(self._origin.changes_since)

    def changes(self, table: str) -> Changes:
        """Return an input table's changes since its bookmark, without triggering a Spark job."""
        source = self._origin
        bookmark = self._old.get(table)
        paths = (
            source.adopted_folders(table)
            if source
            else [table_path(self._data_dir, table)]
        )
        listings = {
            path: FileSystem(self._spark, path).data_files(path) for path in paths
        }
        watermarks = {path: _file_watermark(files) for path, files in listings.items()}
        self._new[table] = {
            "version": source.version if source else 0,
            "stamps": watermarks,
        }

        old_watermarks = bookmark["stamps"] if bookmark else {}
        deltas = [
            self._in_files(table, path, listings[path], old_watermarks.get(path))
            for path in paths
        ]
        if source:
            removed_paths = sorted(set(old_watermarks) - set(watermarks))
            deltas.append(
                self._in_versions(
                    table,
                    bookmark["version"] if bookmark else None,
                    bool(removed_paths),
                )
            )
            deltas += [
                self._given_up(table, path, bookmark["version"], old_watermarks[path])
                for path in removed_paths
            ]

        def conform_and_union(dfs: Iterable[DataFrame]) -> DataFrame:
            return union_all(conform_to_schema(df, schema_of(table)) for df in dfs)

        full_df = conform_and_union(delta.everything for delta in deltas)
        if bookmark is None:
            return Changes(full_df, full_df)
        replaced_dfs = [
            delta.replaced for delta in deltas if delta.replaced is not None
        ]
        captures_deletes = all(delta.is_traced for delta in deltas)
        return Changes(
            full_df,
            conform_and_union(delta.rows for delta in deltas),
            is_empty=not any(deltas),
            only_added=all(delta.only_added for delta in deltas),
            replaced=(
                conform_and_union(replaced_dfs)
                if replaced_dfs and captures_deletes
                else None
            ),
        )

    def grant_changes(self, created_before: date | None = None) -> Changes:
        """Return the `changes` to the grants table, with a `program` column added.

        Grants created on or after `created_before` are deferred until a read with a later cutoff
        or no cutoff. The cutoff never decreases.
        """
        changes = self.changes("beneficio")
        bookmark = self._old.get("beneficio")
        previous_cutoff = (
            date.fromisoformat(bookmark["created_before"]) if bookmark else None
        )
        cutoff = max(created_before or date.max, previous_cutoff or date.min)
        self._new["beneficio"]["created_before"] = cutoff.isoformat()
        full_df = changes.everything.filter(_created_before(cutoff))
        changed_df = changes.rows.filter(_created_before(previous_cutoff or cutoff))
        if previous_cutoff and previous_cutoff < cutoff:
            changed_df = changed_df.union(
                full_df.filter(~_created_before(previous_cutoff))
            )
            changes = replace(changes, is_empty=False)
        program_column = {"program": program_tag()}
        if changes.replaced is not None:
            processed_df = changes.replaced.filter(_created_before(previous_cutoff))
            changes = replace(
                changes, replaced=processed_df.withColumns(program_column)
            )
        return replace(
            changes,
            everything=full_df.withColumns(program_column),
            rows=changed_df.withColumns(program_column),
        )

    def acknowledge(self, txn: Draft) -> None:
        """Advance the bookmarks past all data read so far, as part of the transaction."""
        txn.set_note(
            self._note, {"context": self._context, "tables": self._old | self._new}
        )

    def _in_files(
        self, table: str, path: str, files: list[FileStatus], watermark: dict | None
    ) -> Changes:
        """Detect file changes, which are append-only if files up to the watermark are unchanged."""
        schema = self._origin.schema(table) if self._origin else schema_of(table)
        # Files that arrive after the listing are deferred to the next read.
        stored_df = self._spark.read.schema(schema).parquet(path)
        full_df = stored_df.filter(_modified_on_or_before(_file_watermark(files)))
        if not _matches_watermark(files, watermark):
            return Changes(full_df, full_df)
        if _file_watermark(files) == watermark:
            return Changes(full_df, full_df.limit(0), is_empty=True, only_added=True)
        return Changes(
            full_df, full_df.filter(~_modified_on_or_before(watermark)), only_added=True
        )

    def _given_up(
        self, table: str, path: str, version: int, watermark: dict
    ) -> Changes:
        """Report external files dropped from the table as replaced rows, if they are unchanged."""
        empty_df = self._origin.read_folders(table, [])
        fs = FileSystem(self._spark, path)
        if not (fs.exists(path) and _matches_watermark(fs.data_files(path), watermark)):
            return Changes(empty_df, empty_df)
        stored_df = self._spark.read.schema(
            self._origin.as_of(version).schema(table)
        ).parquet(path)
        return Changes(
            empty_df,
            empty_df,
            replaced=stored_df.filter(_modified_on_or_before(watermark)),
        )

    def _in_versions(
        self, table: str, version: int | None, external_files_removed: bool
    ) -> Changes:
        source = self._origin
        external_folders = set(self._origin.adopted_folders(table))
        managed_folders = [
            folder for folder in source.folders(table) if folder not in external_folders
        ]
        full_df = source.read_folders(table, managed_folders)
        if version is None:
            return Changes(full_df, full_df)
        updates = [
            update[table] for update in self._updates_since(version) if table in update
        ]
        if external_files_removed or any(update["removed"] for update in updates):
            old_snapshot = source.as_of(version)
            old_folders = set(old_snapshot.folders(table)).difference(
                old_snapshot.adopted_folders(table)
            )
            added_df = source.read_folders(
                table, sorted(set(managed_folders) - old_folders)
            )
            removed_df = old_snapshot.read_folders(
                table, sorted(old_folders - set(managed_folders))
            )
            return Changes(full_df, added_df, replaced=removed_df)
        # These folders remain readable even if they have since been compacted.
        added_folders = [
            folder
            for update in updates
            for folder in update["added"]
            if folder not in external_folders
        ]
        return Changes(
            full_df,
            source.read_folders(table, added_folders),
            not added_folders,
            only_added=True,
        )


def forget_bookmarks(txn: Draft, job_name: str) -> None:
    """Reset a job's bookmarks to force a full reload of its input."""
    txn.set_note(_bookmarks_key(job_name), None)


def _bookmarks_key(job_name: str) -> str:
    return f"{job_name}/bookmarks"


def _file_watermark(files: list[FileStatus]) -> dict:
    digest = hashlib.sha256(repr(sorted(map(tuple, files))).encode()).hexdigest()
    return {
        "newest": max((file.modified for file in files), default=-1),
        "digest": digest,
    }


def _matches_watermark(files: list[FileStatus], watermark: dict | None) -> bool:
    """Return whether the files modified up to the watermark still match its digest."""
    return (
        bool(watermark)
        and _file_watermark([f for f in files if f.modified <= watermark["newest"]])
        == watermark
    )


def _modified_on_or_before(watermark: dict) -> Column:
    return col("_metadata.file_modification_time") <= timestamp_millis(
        lit(watermark["newest"])
    )


def _created_before(cutoff: date) -> Column:
    return lit(True) if cutoff == date.max else col("created_at") < cutoff
