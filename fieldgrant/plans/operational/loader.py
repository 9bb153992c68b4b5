"""Exactly-once loading of any program's deliveries into the operational tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    substring,
    when,
)

from fieldgrant.functions.coordinates import COORDINATE_TYPE
from fieldgrant.functions.numbers import parse_double
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.batching import ROWS_PER_BATCH, compute_id_ranges
from fieldgrant.operators.joins import (
    skew_join,
    prefilter_by_keys,
    scalar,
    filter_to_batch_range,
)
from fieldgrant.operators.keys import materialize_with_ids
from fieldgrant.operators.reshape import union_all
from fieldgrant.plans.operational import registers
from fieldgrant.plans.operational.intake import OK, prepare_deliveries_lenient
from fieldgrant.programs import (
    FERTILIZER,
    MECHANIZATION,
    OLDER_FERTILIZER,
    PROGRAMS,
    Program,
)
from fieldgrant.sources.deliveries import is_pending
from fieldgrant.sources.ledger import (
    LEDGER,
    LEDGER_SCHEMA,
    MAX_ERROR_LENGTH,
    ChangedInputError,
    with_fingerprint,
)
from fieldgrant.sources.schemas import SCHEMAS
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse, WriteResult
from fieldgrant.workspace import run_concurrently, temporary_steps

log = logging.getLogger(__name__)

OPERATIONAL_TABLES = (
    "beneficio",
    "beneficiario",
    "direccion",
    "beneficiario_asociacion",
)

NUMERIC_ADDRESS_SCHEMA = f"""
    id bigint, canton string, parroquia string, recinto_comuna_sector string,
    coordenada_x {COORDINATE_TYPE}, coordenada_y {COORDINATE_TYPE}"""

# Maps delivery columns (after id assignment) to grant table columns.
GRANT_SOURCE_COLUMNS = {
    "beneficio_id": "id",
    "beneficiario_id": "beneficiario_id",
    "program": "tipo_beneficio",
    "tipo_cultivo": "tipo_cultivo",
    "fecha_entrega": "fecha_entrega",
    "monto": "monto",
    "hectareas": "hectareas_beneficiadas",
    "acta": "acta",
    "lugar_entrega": "lugar_entrega",
    "observacion": "observaciones",
    "anio": "anio_beneficio",
}

FERTILIZER_KINDS = (
    "fertilizante_nitrogenado",
    "npk_elementos_menores",
    "organico_foliar",
)

# Metadata key for the maximum id recorded in the ledger for each staging table.
HIGH_WATER_MARKS = f"{LEDGER}/high_water_marks"


@dataclass(frozen=True)
class LoadReport:
    """Row counts and intermediate results of a single load."""

    loaded: int
    failed: int
    created: dict[str, int]
    """Number of rows inserted into each table."""
    deliveries: DataFrame = field(repr=False)
    """Deliveries with their `status`. An intermediate result, like `recipients` and `addresses`."""
    recipients: DataFrame = field(repr=False)
    """Output of `registers.resolve_recipients`."""
    addresses: DataFrame = field(repr=False)
    """Output of `registers.resolve_addresses`."""

    @property
    def success_pct(self) -> float:
        """Percentage of deliveries loaded as grants, or 0 if there were no deliveries."""
        return 100 * self.loaded / max(self.loaded + self.failed, 1)


def open_store(draft: Draft, data_dir: str | None) -> None:
    """Initialize missing operational tables from `data_dir` if given, otherwise as empty tables."""
    if data_dir is not None:
        draft.adopt(data_dir, *OPERATIONAL_TABLES)
    draft.create("direccion", NUMERIC_ADDRESS_SCHEMA)
    for table in OPERATIONAL_TABLES:
        draft.create(table, SCHEMAS[table])
    draft.create(LEDGER, LEDGER_SCHEMA)


def filter_unloaded_deliveries(
    snapshot: Snapshot, deliveries: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Return the programs' pending deliveries that have no ledger entry."""
    flagged = with_is_loaded(snapshot, deliveries.filter(is_pending()), programs)
    return flagged.filter(~col("is_loaded")).drop("is_loaded")


def filter_unloaded_staging_rows(
    snapshot: Snapshot, staged: DataFrame, program: Program
) -> DataFrame:
    """Add a fingerprint to rows in the staging schema and apply `filter_unloaded_deliveries`."""
    fingerprinted = with_fingerprint(staged).withColumn(
        "source", lit(program.staging_table)
    )
    return filter_unloaded_deliveries(snapshot, fingerprinted, [program]).drop("source")


def high_water_marks(snapshot: Snapshot) -> dict[str, int]:
    """Return the maximum id loaded by any job, for each staging table with loaded rows."""
    if not snapshot.folders(LEDGER):
        return {}
    if watermarks := snapshot.note(HIGH_WATER_MARKS, None):
        return watermarks
    return dict(
        snapshot.read(LEDGER).groupBy("source").agg(F.max("id")).dropna().collect()
    )


def with_is_loaded(
    snapshot: Snapshot, pending: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Add an `is_loaded` flag to the programs' deliveries, true for those with a ledger entry.

    Only rows up to the high-water mark are compared with the ledger. If all of them are present,
    as after loading in id order, the flag is just an id predicate, so downstream steps can prune
    files that are already loaded.

    Raises:
        ChangedInputError: A delivery id is already in the ledger with a different fingerprint.
    """
    join_keys = ["source", "id"]
    watermarks = high_water_marks(snapshot)
    sources = [
        program.staging_table
        for program in programs
        if program.staging_table in watermarks
    ]
    if not sources:
        return pending.withColumn("is_loaded", lit(False))
    within_watermark = reduce(
        or_, ((col("source") == s) & (col("id") <= watermarks[s]) for s in sources)
    )
    candidates = pending.filter(within_watermark)
    ledger = filter_to_batch_range(
        snapshot.read(LEDGER).filter(col("source").isin(sources)), candidates, "id"
    )
    entries = prefilter_by_keys(ledger, candidates, join_keys).select(
        *join_keys, struct("fingerprint").alias("entry")
    )
    changed_key = when(
        col("fingerprint") != col("entry.fingerprint"), struct(*join_keys)
    )
    joined = candidates.join(entries, join_keys, "left")
    conflict, unmatched_count = joined.agg(
        F.min(changed_key), count_if(isnull("entry"))
    ).first()
    if conflict:
        raise ChangedInputError(
            f"row {conflict.id} of {conflict.source} was loaded with other content; "
            "give new deliveries new ids, or load into a new warehouse"
        )
    if not unmatched_count:
        return pending.withColumn("is_loaded", within_watermark)
    with_entries = pending.join(entries, join_keys, "left")
    return with_entries.select(*pending.columns, isnotnull("entry").alias("is_loaded"))


def load_pending(
    warehouse: Warehouse,
    deliveries: DataFrame,
    programs: Sequence[Program],
    init_tables: Callable[[Draft], None],
    max_rows: int = ROWS_PER_BATCH,
) -> None:
    """Load pending deliveries, committing at most `max_rows` per batch.

    A larger backlog is split by program and then into ascending id ranges. The first write wins
    either way, so the result matches a single load. A failure rolls back only the current batch.
    If nothing is pending, no rows are written.

    Args:
        warehouse: Warehouse containing the operational tables.
        deliveries: The programs' staged rows, including any already loaded.
        programs: Programs to load, in order of precedence.
        init_tables: Callback run at the start of each transaction. Must call `open_store`.
        max_rows: Maximum number of deliveries per batch.
    """
    pending = filter_unloaded_deliveries(warehouse, deliveries, programs)
    pending_count = pending.count()
    if pending_count <= max_rows:
        with warehouse.step() as txn:
            init_tables(txn)
            if pending_count or not all(
                txn.has(program.detail_table) for program in programs
            ):
                load_deliveries(txn, prepare_deliveries_lenient(pending), programs)
        return
    with temporary_steps(warehouse.spark):
        program_dfs = (
            pending.filter(col("source") == program.staging_table)
            for program in programs
        )
        batches = [
            batch for df in program_dfs for batch in compute_id_ranges(df, max_rows)
        ]
        for batch in batches:
            with warehouse.step() as txn:
                init_tables(txn)
                load_deliveries(
                    txn,
                    prepare_deliveries_lenient(batch.rows),
                    programs,
                    batch is batches[-1],
                )


def load_deliveries(
    draft: Draft,
    prepared: DataFrame,
    programs: Sequence[Program],
    is_last_batch: bool = True,
) -> LoadReport:
    """Load accepted deliveries as grants and record every delivery's outcome in the ledger.

    Args:
        draft: Transaction on which `open_store` has been called.
        prepared: Unloaded deliveries from `prepare_deliveries_lenient` or
            `prepare_deliveries_strict`.
        programs: Programs the deliveries belong to.
        is_last_batch: False if more batches follow, so that recipients inserted by this batch
            still count as new in those batches.
    """
    batch, max_recipient_id, _ = run_concurrently(
        draft.spark,
        partial(with_grant_ids, draft, prepared, col("status") == OK),
        partial(draft.highest_id, "beneficiario"),
        partial(registers.address_keys, draft),
    )
    accepted = batch.filter(isnotnull("beneficio_id"))
    run_key = (
        f"{LEDGER}/open_run/{','.join(program.staging_table for program in programs)}"
    )
    last_known_recipient = draft.note(run_key, max_recipient_id)
    draft.set_note(run_key, None if is_last_batch else last_known_recipient)

    # Run tasks that need no address or recipient ids first, then the writes that depend on them.
    addresses, recipients, ledger_write, *independent_writes = run_concurrently(
        draft.spark,
        partial(registers.resolve_addresses, draft, accepted),
        partial(registers.resolve_recipients, draft, accepted, "address"),
        partial(record_outcomes, draft, batch, last_known_recipient),
        partial(registers.add_associations, draft, accepted),
        partial(registers.add_crops, draft, accepted),
        *(partial(add_details, draft, accepted, program) for program in programs),
    )
    memberships = registers.count_membership_deliveries(accepted)
    add_recipient_id = partial(registers.with_recipient_id, recipients=recipients)
    dependent_writes = run_concurrently(
        draft.spark,
        lambda: draft.append("beneficio", to_grant_rows(add_recipient_id(accepted))),
        lambda: registers.add_memberships(
            draft, add_recipient_id(memberships, spread_by="asociacion")
        ),
        partial(registers.add_recipients, draft, recipients, addresses),
        partial(registers.add_addresses, draft, addresses),
    )

    insert_counts = {
        result.table: result.count for result in independent_writes + dependent_writes
    }
    loaded_count = insert_counts["beneficio"]
    report = LoadReport(
        loaded_count,
        ledger_write.count - loaded_count,
        insert_counts,
        batch,
        recipients,
        addresses,
    )
    log.info("%s, success rate %.1f%%", report, report.success_pct)
    return report


def with_grant_ids(
    draft: Draft, deliveries: DataFrame, is_granted: Column
) -> DataFrame:
    """Materialize deliveries, assigning a new `beneficio_id` to rows that match `is_granted`."""
    max_id = draft.highest_id("beneficio")
    return materialize_with_ids(deliveries, "beneficio_id", is_granted, max_id)


def to_grant_rows(deliveries: DataFrame) -> DataFrame:
    """Map deliveries with a `beneficio_id` and a `beneficiario_id` to the `beneficio` schema."""
    select_exprs = (
        f"{source} AS {target}" for source, target in GRANT_SOURCE_COLUMNS.items()
    )
    return deliveries.selectExpr(*select_exprs, "localtimestamp() AS created_at")


def add_details(draft: Draft, accepted: DataFrame, program: Program) -> WriteResult:
    """Append a detail row for each of the program's deliveries, keyed by its `beneficio_id`."""
    program_df = accepted.filter(col("program") == program.tag)
    details = program_df.select(
        col("beneficio_id").alias("id"), f"{program.detail_table}.*"
    )
    return draft.append(
        program.detail_table, details.withColumns(_derived_details(program))
    )


def _derived_details(program: Program) -> dict[str, Column]:
    if program is FERTILIZER:
        units = [fill_null(kind, 0).cast("bigint") for kind in FERTILIZER_KINDS]
        units_by_kind = map_from_arrays(lit(list(FERTILIZER_KINDS)), array(*units))
        return {"total_units": sum(units), "units_by_kind": units_by_kind}
    if program is MECHANIZATION:
        return {"x": parse_double("coord_x"), "y": parse_double("coord_y")}
    return {}


def record_outcomes(
    draft: Draft, batch: DataFrame, last_known_recipient: int
) -> WriteResult:
    """Append deliveries to the ledger with their `status`, `error_message` and `beneficio_id`."""
    ledger_columns = {
        "error_message": substring("error_message", 1, MAX_ERROR_LENGTH),
        "last_known_recipient": lit(last_known_recipient),
    }
    watermarks = high_water_marks(draft)

    def build_watermark_expr(source: str) -> Column:
        source_id = when(col("source") == source, col("id"))
        return greatest(F.max(source_id), lit(watermarks.get(source)).cast("bigint"))

    sources = [program.staging_table for program in (*PROGRAMS, OLDER_FERTILIZER)]
    result = draft.append(
        LEDGER,
        batch.withColumns(ledger_columns),
        {s: build_watermark_expr(s) for s in sources},
    )
    new_watermarks = {
        s: result.metrics[s] for s in sources if result.metrics[s] is not None
    }
    draft.set_note(HIGH_WATER_MARKS, new_watermarks)
    return result


def read_loaded_grants(snapshot: Snapshot) -> DataFrame:
    """Read grants from the first load onward. Older grants have lower ids, so their files are pruned."""
    min_grant_id = scalar(snapshot.read(LEDGER), F.min("beneficio_id"))
    return snapshot.read("beneficio").filter(col("id") >= min_grant_id)


def is_newcomer(entries: DataFrame, recipient_id_col: str) -> Column:
    """Return whether a recipient was inserted during or after the ledger entries' first load."""
    return fill_null(
        col(recipient_id_col) > scalar(entries, F.min("last_known_recipient")), False
    )


def read_outcomes(snapshot: Snapshot, program: Program) -> DataFrame:
    """Read the program's ledger rows.

    Rows loaded as grants are enriched with `is_new_recipient` and the `grant`, `detail` and
    `recipient` structs.
    """

    def nest_columns(
        df: DataFrame, struct_name: str, join_key: str, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            col("id").alias(join_key), *extra_columns, struct("*").alias(struct_name)
        )

    ledger = snapshot.read(LEDGER).filter(col("source") == program.staging_table)
    grants = nest_columns(
        read_loaded_grants(snapshot), "grant", "beneficio_id", "beneficiario_id"
    )
    details = nest_columns(
        snapshot.read(program.detail_table), "detail", "beneficio_id"
    )
    recipients = nest_columns(
        snapshot.read("beneficiario"), "recipient", "beneficiario_id"
    )
    recipient_grants = skew_join(
        grants, recipients, "beneficiario_id", spread_by="beneficio_id"
    )
    enriched = (
        ledger.join(recipient_grants, "beneficio_id")
        .join(details, "beneficio_id")
        .withColumn(
            "is_new_recipient", col("beneficiario_id") > col("last_known_recipient")
        )
    )
    return union_all([enriched, ledger.filter(col("status") != OK)])
