"""Incrementally load new grants into the star schema and retry earlier rejects.

Each run reads the grant files added since the last run, plus the rejects if a dimension has
changed. Other processed grants are never reprocessed, and existing facts are never updated.
"""

import logging
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, upper

from fieldgrant.functions.text import as_code
from fieldgrant.operators.batching import ROWS_PER_BATCH, compute_id_ranges
from fieldgrant.operators.joins import absent_from, skew_join
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.dimensions import CROP_DIM, PERSON_DIM, LOCATION_DIM
from fieldgrant.plans.star.facts import FACTS, GRANT_COLUMNS
from fieldgrant.plans.star.sync import sync_dimensions
from fieldgrant.programs import FERTILIZER, REPORTING_DATE, SEEDS, Program
from fieldgrant.sources.changes import ChangeReader, Changes, forget_bookmarks
from fieldgrant.sources.keyed import KeyedTable
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse
from fieldgrant.workspace import materialize, temporary_steps

log = logging.getLogger(__name__)

PAST_REJECTS_SCHEMA = "beneficio_id bigint, outcome string, load_run int"


@dataclass(frozen=True)
class LoadRoute:
    """Configuration for a fact load with its own run counter, bookmarks and reject table."""

    program: Program | None
    """The program to load, or None for all programs."""
    trims_crops: bool = True
    catalogued_only: bool = True
    """If False, accept any member of the crop dimension."""

    @property
    def name(self) -> str:
        """The name used to track this route's runs."""
        return f"star_load_{self._scope}"

    @property
    def rejects(self) -> str:
        """The table of currently rejected grants, each with its `outcome` and `load_run`."""
        return f"fact_rejects_{self._scope}"

    @property
    def past_rejects(self) -> str:
        """The archive table for reject reasons that no longer apply."""
        return f"{self.rejects}_past"

    @property
    def _scope(self) -> str:
        return self.program.tag.lower() if self.program else "all"

    def own(self, grants: DataFrame) -> DataFrame:
        """Filter grants to this route's program and select the columns needed to build facts."""
        crop_code = (
            as_code("tipo_cultivo") if self.trims_crops else upper("tipo_cultivo")
        )
        filtered = (
            grants.filter(col("program") == self.program.tag)
            if self.program
            else grants
        )
        return (
            facts.fill_fertilizer_defaults(filtered)
            .withColumn("codigo_cultivo", crop_code)
            .select(*GRANT_COLUMNS)
        )


SEED_ROUTE = LoadRoute(SEEDS, trims_crops=False)
FERTILIZER_ROUTE = LoadRoute(FERTILIZER)
ALL_PROGRAMS_ROUTE = LoadRoute(None, catalogued_only=False)


@dataclass(frozen=True)
class StarLoadReport:
    """Metrics for one run of a star schema load."""

    run: int
    pending: int
    """The number of new grants plus existing rejects."""
    written: dict[str, int]
    """The number of rows written to each table."""


def load_star(
    warehouse: Warehouse,
    data_dir: str,
    routes: Sequence[LoadRoute],
    refresh_dimensions: bool = True,
    created_before: date | None = None,
    max_rows: int | None = ROWS_PER_BATCH,
    as_of: date = REPORTING_DATE,
) -> list[StarLoadReport]:
    """Sync the dimensions, then append new grants and any rejects that now resolve.

    Each unresolved grant has one row in its route's reject table, with the latest reject reason.
    An interrupted run is safe to rerun, and a run with no new input commits nothing.

    Args:
        warehouse: The warehouse containing the star schema.
        data_dir: The directory containing the operational and lookup tables.
        routes: The routes that select which grants to load.
        refresh_dimensions: Whether to update the attributes of existing dimension members. If
            False, only insert new members and set seed recipient flags.
        created_before: Exclusive creation date cutoff. Other grants are deferred to a later run.
        max_rows: The maximum number of grants per batch, committed in id order. If None, the
            dimensions and all facts are committed in a single transaction.
        as_of: The reference date for calculating ages.
    """
    with ExitStack() as stack:
        stack.enter_context(temporary_steps(warehouse.spark))
        tables, step = warehouse, warehouse.step
        if max_rows is None:
            tables = stack.enter_context(warehouse.step())
            step, max_rows = partial(nullcontext, tables), sys.maxsize
        with step() as txn:
            dimension_counts = sync_dimensions(
                txn, data_dir, refresh_dimensions, created_before, as_of
            )
        reports = []
        for route in routes:
            run, reader = _LoadRun(tables, step, route), ChangeReader(
                tables, route.name, data_dir
            )
            pending_count = run.catch_up(reader, created_before, max_rows)
            reports.append(
                StarLoadReport(
                    run.number, pending_count, dimension_counts | run.written
                )
            )
            log.info("%s: %s", route.name, reports[-1])
    return reports


def load_seed_facts(
    warehouse: Warehouse, data_dir: str, created_before: date | None = None
) -> StarLoadReport:
    """Refresh the dimensions and load seed facts in a single transaction."""
    return load_star(
        warehouse, data_dir, [SEED_ROUTE], True, created_before, max_rows=None
    )[0]


def load_fertilizer_facts(
    warehouse: Warehouse,
    data_dir: str,
    created_before: date | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> StarLoadReport:
    """Load fertilizer facts, inserting new dimension members without refreshing existing ones."""
    return load_star(
        warehouse, data_dir, [FERTILIZER_ROUTE], False, created_before, max_rows
    )[0]


def last_run(tables: Snapshot, route: LoadRoute) -> int:
    """Return the route's last completed run number, ignoring no-op runs, or 0 if there is none."""
    return max(tables.last_batch(route.name), 0)


def clear_rejects(txn: Draft, route: LoadRoute) -> None:
    """Drop a route's rejects and bookmarks so its next run retries every grant not yet loaded."""
    txn.forget(route.rejects)
    forget_bookmarks(txn, route.name)


class _LoadRun:
    """One run of a route. `step` opens a transaction whose changes appear in `tables` on exit."""

    def __init__(
        self,
        tables: Snapshot,
        step: Callable[[], AbstractContextManager[Draft]],
        route: LoadRoute,
    ):
        self._tables = tables
        self._step = step
        self._route = route
        self._crops = facts.crop_keys(tables, route.catalogued_only)
        self.number = last_run(tables, route) + 1
        self.written = Counter({FACTS: 0, route.rejects: 0})

    def catch_up(
        self, reader: ChangeReader, created_before: date | None, max_rows: int
    ) -> int:
        """Run the incremental load and return the number of grants that were pending."""
        tables, route = self._tables, self._route
        changes = reader.grant_changes(created_before)
        digest = facts.dimension_digest(tables, CROP_DIM, PERSON_DIM, LOCATION_DIM)
        digest_key = f"{route.name}/members_tried"
        dimensions_changed = tables.note(digest_key, None) != digest
        if tables.has(route.rejects) and not (changes or dimensions_changed):
            return self._waiting()
        if tables.folders(route.rejects) and not changes.only_added:
            self._retire(self._outdated_rejects(changes))
        pending_grants = facts.exclude_existing_grants(
            tables, route.own(changes.rows), FACTS, route.rejects
        )
        retry_count = 0
        if tables.folders(route.rejects):
            pending_grants = materialize(pending_grants)
        if tables.folders(route.rejects) and dimensions_changed:
            retry_candidates = materialize(self._hopeful_rejects())
            persons = facts.person_keys(
                tables,
                pending_grants.unionByName(facts.rejects_to_grants(retry_candidates)),
            )
            retry_grants = self._with_other_outcome(retry_candidates, persons)
            pending_grants = pending_grants.unionByName(retry_grants)
            retry_count = retry_grants.count()
        else:
            if changes:
                with self._step() as txn:
                    facts.cache_person_keys(txn, route.own(changes.rows))
            persons = facts.person_keys(tables, pending_grants)

        id_ranges = compute_id_ranges(pending_grants, max_rows)
        pending_count = (
            sum(id_range.size for id_range in id_ranges) + self._waiting() - retry_count
        )
        log.info(
            "%s: %d grants are not in the fact table yet", route.name, pending_count
        )
        # The first run creates its tables even when there are no grants.
        batches = [id_range.rows for id_range in id_ranges] or (
            [] if tables.has(route.rejects) else [pending_grants]
        )
        for batch in batches:
            with self._step() as txn:
                if retry_count:
                    self._move_to_past(txn, batch)
                self._write(txn, batch, persons)
        with self._step() as txn:
            txn.set_note(digest_key, digest)
            if changes or batches:
                reader.acknowledge(txn)
                txn.finish_batch(route.name, self.number)
        return pending_count

    def _waiting(self) -> int:
        """Count the current rejects. This only reads Parquet metadata."""
        tables = self._tables
        reject_table = self._route.rejects
        return tables.read(reject_table).count() if tables.folders(reject_table) else 0

    def _write(self, txn: Draft, grants: DataFrame, persons: DataFrame) -> None:
        resolved = facts.resolve_grants(grants, persons, self._crops)
        with_load_run = resolved.withColumn("load_run", lit(self.number))
        txn.create(self._route.past_rejects, PAST_REJECTS_SCHEMA)
        write_result = facts.write_facts(
            txn,
            with_load_run,
            FACTS,
            self._route.rejects,
            keep_rejects=True,
            is_balanced=facts.requires_shuffle(grants, persons),
        )
        self.written.update(write_result.metrics)

    def _outdated_rejects(self, changes: Changes) -> DataFrame:
        """Return rejects whose grant was updated or deleted when the source was rewritten."""
        content = struct(*GRANT_COLUMNS).alias("content")
        rejected = facts.rejects_to_grants(
            self._tables.read(self._route.rejects)
        ).select("id", content)
        return absent_from(
            rejected, self._route.own(changes.everything).select(content), "content"
        )

    def _hopeful_rejects(self) -> DataFrame:
        """Return rejects with a known crop, excluding `NO_DATE`. No others can change outcome."""
        rejects = self._tables.read(self._route.rejects).filter(
            col("outcome") != facts.NO_DATE
        )
        return skew_join(
            rejects, self._crops, "codigo_cultivo", "left_semi", "beneficio_id"
        )

    def _with_other_outcome(self, rejects: DataFrame, persons: DataFrame) -> DataFrame:
        """Return rejects that would now load or fail for a different reason, in the grant schema.

        Rejects that another route has since loaded are archived instead.
        """
        resolved = facts.resolve_grants(
            facts.rejects_to_grants(rejects), persons, self._crops
        )
        changed_rejects = resolved.join(
            rejects, ["beneficio_id", "outcome"], "left_anti"
        )
        grants = materialize(facts.rejects_to_grants(changed_rejects))
        if grants.isEmpty():
            return grants
        pending_grants = materialize(
            facts.exclude_existing_grants(self._tables, grants, FACTS)
        )
        self._retire(grants.join(pending_grants, "id", "left_anti"))
        return pending_grants

    def _retire(self, grants: DataFrame) -> None:
        with self._step() as txn:
            self._move_to_past(txn, materialize(grants.select("id")))

    def _move_to_past(self, txn: Draft, grants: DataFrame) -> None:
        """Archive these grants' reject reasons and delete their rows from the reject table."""
        reject_table = KeyedTable(self._route.rejects, "beneficio_id")
        stale_rejects = reject_table.rows_for(
            txn, grants.selectExpr("id AS beneficio_id")
        )
        archived = txn.append(self._route.past_rejects, stale_rejects)
        if archived.count:
            reject_table.delete(txn, archived.rows)
