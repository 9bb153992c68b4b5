"""Upsert and delete rows in a large table without a full rewrite.

A table is hash-partitioned into buckets by key the first time an existing row changes. Later
changes rewrite only the buckets containing the affected keys. Insert-only batches are appended,
then compacted into their buckets by the next update or delete.
"""

import logging
import re
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from fieldgrant.operators.joins import absent_from, matching, anti_join
from fieldgrant.operators.merge import INSERTED, UNCHANGED, UPDATED, MergePolicy, upsert
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.operators.sizing import estimated_bytes
from fieldgrant.sources.warehouse import (
    SCATTERED_FOLDERS,
    Draft,
    Snapshot,
    conform_to_schema,
)
from fieldgrant.workspace import materialize

log = logging.getLogger(__name__)

BUCKET = "bucket"
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 16

# Repartition a table once its buckets exceed their target size by this factor.
MAX_GROWTH = 4

# Extracts a path's random write id, which is unaffected by escaping. Data folder paths have none.
WRITE_ID = r"^(?:.*/write=[^/]*-([0-9a-f]{32}))?"


@dataclass(frozen=True)
class MergeResult:
    """The rows and metrics produced by a merge."""

    table: str
    key: str
    before: DataFrame
    """The table before the merge."""
    rows: DataFrame
    """The merged rows for the incoming keys, with their `action`; an intermediate result."""
    inserted: int
    updated: int
    """The number of existing rows matched, whether or not a value changed."""
    count: int
    """The number of new or modified rows."""

    def whole_table(self) -> DataFrame:
        """Return all rows of the table after the merge, with their `action`."""
        unchanged = absent_from(self.before, self.rows, self.key)
        return union_all([self.rows, unchanged.withColumn("action", lit(UNCHANGED))])

    def tally(self) -> dict[str, int]:
        """Return the table's row count per action."""
        unchanged_count = self.before.count() - self.updated
        return {
            INSERTED: self.inserted,
            UPDATED: self.updated,
            UNCHANGED: unchanged_count,
        }


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with a unique, non-null key column."""

    table: str
    key: str

    def rows_for(self, tables: Snapshot, batch: DataFrame) -> DataFrame:
        """Return existing rows matching the batch's keys, pruning unrelated buckets."""
        candidates = tables.read_folders(self.table, self._folders_for(tables, batch))
        return matching(candidates, batch, self.key)

    def merge(
        self,
        txn: Draft,
        incoming: DataFrame,
        policies: Mapping[str, MergePolicy],
        fill_missing: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> MergeResult:
        """Upsert a batch, skipping the write if it has no new keys or changed values.

        Args:
            txn: A transaction in which the table exists.
            incoming: One row per key. Columns that the table lacks are returned but not stored.
            policies: Merge policies passed to `upsert`.
            fill_missing: Populates missing values in the merged rows, such as ids for new rows.
        """
        before = txn.read(self.table)
        batch = materialize(incoming)
        row_struct = struct(*before.columns)
        action = col("action")
        # Repartition for the join before adding the struct, to avoid shuffling every value twice.
        existing = (
            self.rows_for(txn, batch)
            .repartition(self.key)
            .withColumn("_stored", row_struct)
        )
        merged = fill_missing(upsert(existing, batch, self.key, policies))
        compared = merged.withColumn("_differs", ~row_struct.eqNullSafe(col("_stored")))
        observation = Observation()
        metrics = alias_columns(
            inserted=count_if(action == INSERTED),
            updated=count_if(action == UPDATED),
            count=count_if("_differs"),
        )
        rows = materialize(compared.drop("_stored").observe(observation, *metrics))
        result = MergeResult(
            self.table, self.key, before, rows.drop("_differs"), **observation.get
        )

        changed = rows.filter("_differs")
        if result.count > result.inserted:
            self._exchange(txn, changed.filter(action == UPDATED), changed)
        elif result.inserted:
            txn.append(self.table, changed)
        log.info(
            "%s: %d inserted, %d updated", self.table, result.inserted, result.updated
        )
        return result

    def overwrite(self, txn: Draft, incoming: DataFrame) -> int:
        """Insert or replace whole rows by key and return the number of incoming rows.

        Unlike `merge`, this skips the change-detection join against existing rows. Use it for
        batches large enough to change every bucket anyway.
        """
        batch = materialize(incoming)
        if count := batch.count():
            self._exchange(txn, batch, batch)
        return count

    def delete(self, txn: Draft, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self._exchange(txn, keys, txn.read_folders(self.table, []))

    def prune(self, txn: Draft, keys: DataFrame, merge_result: MergeResult) -> int:
        """Delete rows whose key is in `keys` but not in the merged batch, and return their count."""
        unmatched_keys = materialize(
            keys.join(merge_result.rows, self.key, "left_anti")
        )
        stale_keys = materialize(self.rows_for(txn, unmatched_keys).select(self.key))
        if count := stale_keys.count():
            self.delete(txn, stale_keys)
        return count

    def _exchange(self, txn: Draft, stale_keys: DataFrame, rows: DataFrame) -> None:
        """Rewrite the folders that may contain `stale_keys`, removing those keys and adding `rows`."""
        target_buckets = max(
            estimated_bytes(txn.read(self.table)) // BUCKET_BYTES, MIN_BUCKETS
        )
        if target_buckets > MAX_GROWTH * self._bucket_count(txn):
            folders = txn.folders(self.table)
            txn.set_note(f"{self.table}/buckets", target_buckets)
        else:
            folders = self._folders_for(txn, stale_keys)
        retained = anti_join(
            txn.read_folders(self.table, folders), stale_keys, self.key
        )
        combined = retained.unionByName(conform_to_schema(rows, txn.schema(self.table)))
        txn.rewrite(
            self.table, folders, combined.withColumn(BUCKET, self._bucket(txn)), BUCKET
        )

    def _bucket_count(self, tables: Snapshot) -> int:
        return tables.note(f"{self.table}/buckets", 0)

    def _bucket(self, tables: Snapshot) -> Column:
        key = col(self.key).cast(tables.schema(self.table)[self.key].dataType)
        return pmod(xxhash64(key), self._bucket_count(tables))

    def _folders_for(self, tables: Snapshot, batch: DataFrame) -> list[str]:
        """Return the folders that may contain the batch's keys, plus those of fragmented buckets."""
        marker = f"/{BUCKET}="
        sealed = tables.sealed_folders(self.table)
        buckets = {f: int(f.rpartition(marker)[2]) for f in sealed if marker in f}
        if not buckets:
            return tables.folders(self.table)
        selected = set(batch.agg(collect_set(self._bucket(tables))).first()[0])
        folder_counts = Counter(buckets.values())
        selected |= {
            bucket
            for bucket in folder_counts
            if folder_counts[bucket] >= SCATTERED_FOLDERS
        }
        return [
            f
            for f in tables.folders(self.table)
            if f not in buckets or buckets[f] in selected
        ]


def find_folders_with_keys(tables: Snapshot, table: str, keys: DataFrame) -> list[str]:
    """Return the folders of an unbucketed table that contain any of the given keys.

    Best suited to keys whose rows are written together, such as a file name. Only the key columns
    are read, and one value per matching folder is collected to the driver.
    """
    key_files = tables.read(table).select(
        *keys.columns, input_file_name().alias("_file")
    )
    matched = key_files.distinct().join(keys, keys.columns, "left_semi")
    write_ids = set(
        matched.agg(collect_set(regexp_extract("_file", WRITE_ID, 1))).first()[0]
    )
    return [
        f
        for f in tables.folders(table)
        if (re.match(WRITE_ID, f)[1] or "") in write_ids
    ]
