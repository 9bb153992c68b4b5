"""Streaming loads: records to staging, deliveries to grants, and grants to facts.

Each micro-batch runs the same code as the batch job. Redelivered rows are deduplicated, and raise
an error if their content has changed. `start_*` starts a load on any streaming DataFrame; each
source needs a distinct `Schedule.source`. `stream_*` runs the load incrementally over a table, at
most `max_rows` at a time, and reports what was written.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldgrant.functions.numbers import total_or_zero
from fieldgrant.functions.text import as_code
from fieldgrant.operators.batching import ROWS_PER_BATCH
from fieldgrant.operators.joins import absent_from, skew_join, filter_to_batch_range
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.operational import loader, registers
from fieldgrant.plans.operational.intake import prepare_deliveries_strict
from fieldgrant.plans.staging.load import split_by_feed, stage_feed
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.dimensions import CROP_DIM, apply_seed_flag_updates
from fieldgrant.plans.star.jobs import FIRST_RUN_DATE
from fieldgrant.plans.star.loader import SEED_ROUTE, clear_rejects, load_seed_facts
from fieldgrant.plans.star.sync import extend_dimensions
from fieldgrant.programs import FERTILIZER, REPORTING_DATE, Program, program_tag
from fieldgrant.sources.deliveries import to_common_schema, is_pending
from fieldgrant.sources.feeds import BLANK, SHEETS, STAGED
from fieldgrant.sources.ledger import LEDGER, fingerprint
from fieldgrant.sources.lookups import read_crop_catalogue
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse
from fieldgrant.streaming.runtime import Schedule, stream_table, write_exactly_once
from fieldgrant.workspace import materialize, run_concurrently, temporary_steps

FILE_ACCOUNTS = "file_accounts"
LIVE_FACTS = "fact_beneficio_live"
LIVE_REJECTS = "fact_rejects_live"
STREAM_REJECTS = "fact_rejects_stream"


def start_staging_ingest(
    records: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Append a stream of feed records to the four staging tables and their quarantine tables.

    Each batch also appends one row of record counts per file to `file_accounts`.
    """

    def ingest_batch(txn: Draft, batch: DataFrame) -> None:
        by_feed, headers = split_by_feed(_filter_unstaged(txn, batch), SHEETS)
        tasks = (
            partial(stage_feed, txn, by_feed, sheet, True, headers) for sheet in SHEETS
        )
        parsed = union_all(
            result.rows.select(
                "id", "feed", "file_name", "received_at", "outcome", "reject_reason"
            )
            for result in run_concurrently(txn.spark, *tasks)
        )
        file_metrics = alias_columns(
            records=count("*"),
            staged=count_if(col("outcome") == STAGED),
            quarantined=count("reject_reason"),
            dropped=count_if(col("outcome") == BLANK),
            last_received=F.max("received_at"),
        )
        txn.append(
            FILE_ACCOUNTS, parsed.groupBy("feed", "file_name").agg(*file_metrics)
        )

    # Exclude received_at: a redelivered record keeps its id but gets a new timestamp.
    fingerprinted = records.withColumn(
        "fingerprint", fingerprint(records.drop("received_at"))
    )
    return write_exactly_once(
        fingerprinted, warehouse, "staging_ingest", ingest_batch, schedule, "record_id"
    )


def _filter_unstaged(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Exclude records that are already staged or quarantined, including by a batch job."""
    table_names = (
        name for sheet in SHEETS for name in (sheet.table, sheet.quarantine_table)
    )
    managed_tables = [
        name
        for name in table_names
        if snapshot.folders(name) and not snapshot.is_adopted(name)
    ]
    if not managed_tables:
        return records.drop("fingerprint")
    existing_ids = union_all(
        snapshot.read(name).selectExpr("id AS record_id") for name in managed_tables
    )
    ids_in_range = filter_to_batch_range(existing_ids, records, "record_id")
    return absent_from(records.drop("fingerprint"), ids_in_range, "record_id")


def stream_staging_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the four sheets' feed records into staging and return record counts per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(start_staging_ingest, warehouse=warehouse)
    stream_table(warehouse, data_dir, "feed_records", start_query, max_rows)
    sums = (
        F.sum(name).alias(name)
        for name in ("records", "staged", "quarantined", "dropped")
    )
    by_file = warehouse.read(FILE_ACCOUNTS).groupBy("feed", "file_name")
    return by_file.agg(*sums, F.max("last_received").alias("last_received"))


def start_operational_load(
    staged: DataFrame,
    warehouse: Warehouse,
    program: Program,
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Load a stream of one program's staged rows as grants into an initialized operational store.

    Rows without a national id are only recorded in the ledger. Small batches check their keys
    against the registries' Bloom filters and read only the row groups that may contain them.
    """

    def load_batch(txn: Draft, batch: DataFrame) -> None:
        registers.index_registries(txn)
        pending = loader.filter_unloaded_deliveries(txn, batch, [program])
        loader.load_deliveries(txn, prepare_deliveries_strict(pending), [program])

    deliveries = to_common_schema(staged.filter(is_pending()), program)
    job_name = f"load_{program.staging_table}"
    return write_exactly_once(deliveries, warehouse, job_name, load_batch, schedule)


def stream_operational_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream pending fertilizer rows into the operational tables and return the ledger.

    `stored_recipient_id` is set only for recipients that existed before the stream started.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as txn:
        loader.open_store(txn, data_dir)
        txn.adopt(data_dir, FERTILIZER.staging_table)
    start_query = partial(
        start_operational_load, warehouse=warehouse, program=FERTILIZER
    )
    stream_table(warehouse, data_dir, FERTILIZER.staging_table, start_query, max_rows)

    recipient_id = col("beneficiario_id")
    ledger_entries = warehouse.read(LEDGER).filter(
        col("source") == FERTILIZER.staging_table
    )
    is_existing_recipient = ~loader.is_newcomer(ledger_entries, "beneficiario_id")
    return loader.read_outcomes(warehouse, FERTILIZER).select(
        "id",
        "status",
        "recipient.cedula",
        *alias_columns(
            stored_recipient_id=when(is_existing_recipient, recipient_id),
            recipient_id=recipient_id,
            grant_id=col("beneficio_id"),
        ),
        "grant.monto",
        "grant.tipo_cultivo",
    )


def _coded(grants: DataFrame) -> DataFrame:
    """Select the fact input columns on the stream, since `foreachBatch` prevents column pruning."""
    return grants.select(
        "id",
        "beneficiario_id",
        "fecha_entrega",
        "monto",
        "hectareas_beneficiadas",
        *alias_columns(program=program_tag(), codigo_cultivo=as_code("tipo_cultivo")),
        fingerprint(grants),
    )


def start_fact_append(
    grants: DataFrame,
    warehouse: Warehouse,
    persons: DataFrame,
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Append a stream of grants to `fact_beneficio_live`, or to `fact_rejects_live` with a reason.

    Args:
        grants: Streaming DataFrame of `beneficio` rows.
        warehouse: A warehouse with a crop dimension.
        persons: Dimension keys per `beneficiario_id`, as returned by `facts.person_keys`.
        schedule: Trigger and commit settings.
    """

    def append_batch(txn: Draft, batch: DataFrame) -> None:
        resolved = facts.resolve_grants(batch, persons, facts.crop_keys(txn))
        facts.write_facts(txn, resolved, LIVE_FACTS, LIVE_REJECTS, keep_rejects=True)

    return write_exactly_once(
        _coded(grants), warehouse, "fact_append", append_batch, schedule
    )


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream all grants into a fact table and return totals by program and outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    # Persons and locations are keyed by their operational ids, so their dimensions aren't needed.
    recipients = read_table(spark, data_dir, "beneficiario")
    locations = read_table(spark, data_dir, "direccion").selectExpr(
        "id AS direccion_id", "id AS place"
    )
    person_keys = skew_join(recipients, locations, "direccion_id").selectExpr(
        "id AS beneficiario_id", "id AS persona_key", "place AS ubicacion_key"
    )
    with temporary_steps(spark):
        with warehouse.update() as txn:
            load_crops = partial(
                CROP_DIM.extend, txn, read_crop_catalogue(spark, data_dir)
            )
            persons, _ = run_concurrently(
                spark, partial(materialize, person_keys), load_crops
            )
        start_query = partial(start_fact_append, warehouse=warehouse, persons=persons)
        stream_table(warehouse, data_dir, "beneficio", start_query, max_rows)

    loaded = warehouse.read(LIVE_FACTS).withColumn("outcome", lit(facts.LOADED))
    outcomes = union_all([loaded, warehouse.read(LIVE_REJECTS)])
    return outcomes.groupBy(col("tipo_beneficio").alias("program"), "outcome").agg(
        *alias_columns(
            grants=count("*"),
            recipients=count_distinct("beneficiario_id"),
            amount=total_or_zero("valor_monetario"),
            hectares=total_or_zero("hectarias_sembradas"),
        )
    )


def start_star_refresh(
    grants: DataFrame,
    warehouse: Warehouse,
    data_dir: str,
    schedule: Schedule | None = None,
    as_of: date = REPORTING_DATE,
) -> StreamingQuery:
    """Append a stream of grants from any program to the star schema's reporting fact table.

    Before each batch's facts are written, missing dimension members are loaded from `data_dir` and
    seed flags are set (visible via `dimensions.read_current_persons`). Unresolved grants are
    written once to `fact_rejects_stream`. Streamed facts have a null `load_run`.
    """

    def load_batch(txn: Draft, batch: DataFrame) -> None:
        missing_grants = facts.exclude_existing_grants(
            txn, batch, facts.FACTS, STREAM_REJECTS
        )
        new_grants = materialize(
            facts.fill_fertilizer_defaults(missing_grants).drop("fingerprint")
        )
        if new_grants.isEmpty():
            return
        persons = extend_dimensions(txn, data_dir, new_grants, as_of)
        resolved = facts.resolve_grants(new_grants, persons, facts.crop_keys(txn))
        fact_rows = resolved.withColumn("load_run", lit(None).cast("int"))
        facts.write_facts(
            txn,
            fact_rows,
            facts.FACTS,
            STREAM_REJECTS,
            keep_rejects=True,
            is_balanced=facts.requires_shuffle(new_grants, persons),
        )

    return write_exactly_once(
        _coded(grants), warehouse, "star_refresh", load_batch, schedule
    )


def stream_star_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run_date: date = FIRST_RUN_DATE,
    grants_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream grants into the star schema and return all facts with their dimension attributes.

    A missing star schema is first initialized from the seed grants created before `first_run_date`.
    The stream reads `beneficio` from `grants_dir`, which defaults to `data_dir`. `origin` indicates
    whether a fact came from a batch load or the stream.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(facts.FACTS):
        load_seed_facts(warehouse, data_dir, first_run_date)
        with warehouse.update() as txn:
            # The stream reprocesses these grants and rejects any that are still unresolved.
            clear_rejects(txn, SEED_ROUTE)
    start_query = partial(start_star_refresh, warehouse=warehouse, data_dir=data_dir)
    stream_table(warehouse, grants_dir or data_dir, "beneficio", start_query, max_rows)
    with warehouse.step() as txn:
        apply_seed_flag_updates(txn)
    return facts.read_facts_with_attributes(
        warehouse,
        None,
        "dim_persona.cedula",
        "dim_persona.es_beneficiario_semillas",
        "dim_ubicacion.ubicacion_id AS direccion_id",
        "dim_ubicacion.provincia",
        "dim_organizacion.nombre AS organizacion",
        "dim_cultivo.codigo_cultivo",
    ).select(
        "beneficio_id",
        when(isnull("load_run"), "stream").otherwise("batch").alias("origin"),
        col("tipo_beneficio").alias("program"),
        "persona_key",
        "ubicacion_key",
        "organizacion_key",
        "cedula",
        "es_beneficiario_semillas",
        "direccion_id",
        "provincia",
        "organizacion",
        "codigo_cultivo",
        "fecha_beneficio",
        "hectarias_sembradas",
        "valor_monetario",
    )
