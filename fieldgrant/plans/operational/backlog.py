"""Load a large backlog in numbered batches and record per-batch metrics in a journal."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count_if, isnotnull, lit, when

from fieldgrant.functions.numbers import total_or_zero
from fieldgrant.operators.batching import ROWS_PER_BATCH, IdRange, compute_id_ranges
from fieldgrant.operators.joins import absent_from
from fieldgrant.operators.ordering import with_row_number
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.operational import loader, registers
from fieldgrant.plans.operational.intake import OK, prepare_deliveries_lenient
from fieldgrant.programs import (
    FERTILIZER,
    MECHANIZATION,
    PLANTS,
    PROGRAMS,
    SEEDS,
    Program,
)
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.sources.warehouse import Draft, Warehouse
from fieldgrant.workspace import temporary_steps

JOURNAL = "load_journal"

JOURNAL_SCHEMA = """
    source string, batch_no bigint, first_id bigint, last_id bigint, grants bigint, errors bigint,
    amount decimal(38,2), new_recipients bigint, new_addresses bigint, new_associations bigint,
    pending_after bigint"""

# Number of deliveries per batch for each program.
BATCH_ROWS = {
    SEEDS.tag: 1000,
    FERTILIZER.tag: 1000,
    PLANTS.tag: 100,
    MECHANIZATION.tag: 100,
}


def backlog_batch_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
    batch_rows: Mapping[str, int] = BATCH_ROWS,
) -> DataFrame:
    """Load all four programs' pending deliveries in batches by ID, and return the journal.

    Metrics are reported per batch, but data is processed in steps. A step holds as many whole
    batches of one program as fit in `max_rows`, and at least one. Each step is committed in one
    transaction with its `load_journal` rows, so an interrupted run resumes after the last
    committed batch. If nothing is pending, nothing is written.

    Each journal row records a batch's ID range, grant and error counts, total amount, counts of new
    recipients, addresses and associations, and the number of rows still pending in its table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for program in PROGRAMS:
        deliveries = read_deliveries(spark, data_dir, [program])
        batch_size = batch_rows[program.tag]
        pending = loader.filter_unloaded_deliveries(warehouse, deliveries, [program])
        with temporary_steps(spark):
            for step in compute_id_ranges(
                pending, max(max_rows // batch_size, 1) * batch_size
            ):
                with warehouse.step() as txn:
                    loader.open_store(txn, data_dir)
                    txn.adopt(data_dir, program.staging_table)
                    _load_step(txn, step, program, batch_size)
    if not warehouse.has(JOURNAL):
        return spark.createDataFrame([], JOURNAL_SCHEMA).limit(0)
    return warehouse.read(JOURNAL)


def _load_step(txn: Draft, step: IdRange, program: Program, batch_size: int) -> None:
    associations = registers.association_names(txn)
    report = loader.load_deliveries(
        txn, prepare_deliveries_lenient(step.rows), [program], not step.remaining
    )
    counter_key = f"{JOURNAL}/{program.staging_table}"
    batch_offset = txn.note(counter_key, 0)
    progress_cols = {
        "source": lit(program.staging_table),
        "batch_no": col("batch_no") + batch_offset,
        "pending_after": step.size + step.remaining - col("rows_so_far"),
    }
    txn.create(JOURNAL, JOURNAL_SCHEMA)
    appended = txn.append(
        JOURNAL,
        _batch_metrics(report, associations, batch_size).withColumns(progress_cols),
    )
    txn.set_note(counter_key, batch_offset + appended.count)


def _batch_metrics(
    report: loader.LoadReport, associations: DataFrame, batch_size: int
) -> DataFrame:
    """Compute per-batch metrics, counting each new entity in the batch of its first delivery."""
    is_ok = col("status") == OK
    member_deliveries = report.deliveries.filter(is_ok & isnotnull("asociacion"))
    first_seen = member_deliveries.groupBy("asociacion").agg(
        F.min("id").alias("source_id")
    )
    new_entities = {
        "new_recipients": registers.filter_new_entities(report.recipients),
        "new_addresses": registers.filter_new_entities(report.addresses),
        "new_associations": absent_from(first_seen, associations, "asociacion"),
    }
    events = [
        report.deliveries.select(
            "id", "status", when(is_ok, col("monto")).alias("paid")
        )
    ]
    for metric, df in new_entities.items():
        events.append(
            df.select(*alias_columns(id=col("source_id"), novelty=lit(metric)))
        )
    numbered = union_all(events).join(
        with_row_number(report.deliveries.select("id").distinct(), "id", "number"), "id"
    )
    batch_no = call_function("div", col("number") - 1, lit(batch_size)) + 1
    return numbered.groupBy(batch_no.alias("batch_no")).agg(
        *alias_columns(
            first_id=F.min("id"),
            last_id=F.max("id"),
            grants=count_if(is_ok),
            errors=count_if(~is_ok),
            amount=total_or_zero("paid"),
            rows_so_far=F.max("number"),
        ),
        *(count_if(col("novelty") == metric).alias(metric) for metric in new_entities),
    )
