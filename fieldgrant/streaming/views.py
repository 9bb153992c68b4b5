"""Tables maintained by streaming queries. Results are unaffected by row order or redelivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldgrant.functions.numbers import total_or_zero
from fieldgrant.operators.batching import ROWS_PER_BATCH
from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.operators.joins import absent_from
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.operational.intake import prepare_deliveries_strict
from fieldgrant.plans.reports.measures import reported_crop
from fieldgrant.programs import SEEDS, program_tag
from fieldgrant.sources.deliveries import to_common_schema, is_pending
from fieldgrant.sources.ledger import fingerprint
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse
from fieldgrant.streaming.runtime import (
    Schedule,
    changed_row_error,
    stream_table,
    write_exactly_once,
)
from fieldgrant.workspace import materialize, run_concurrently

RECIPIENT_SIGHTINGS = "new_recipient_sightings"
RECIPIENT_RECEIPTS = "new_recipient_receipts"
MONTHLY_TOTALS = "monthly_totals"


def start_recipient_register(
    seeds: DataFrame,
    warehouse: Warehouse,
    recipients: DataFrame,
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Start a query that registers recipients in the seed stream who are not in `recipients`.

    Spark's state store holds each recipient's first row and row count, plus every row id. Each
    micro-batch updates only its own keys and appends the changed recipients, so it never reads
    the stream's earlier output. Use `new_recipients` to read the register.
    """
    source = (schedule or Schedule()).source

    def materialize_and_validate(batch_df: DataFrame) -> DataFrame:
        updates_df = materialize(batch_df)
        if changed_row := updates_df.filter(
            isnotnull("row_id") & (col("deliveries") > 1)
        ).first():
            raise changed_row_error(changed_row.row_id)
        return updates_df

    def append_updates(txn: Draft, updates_df: DataFrame) -> None:
        tagged_df = updates_df.withColumn("source", lit(source))
        recipient_updates_df = tagged_df.filter(isnull("row_id")).select(
            "cedula", "first.*", "deliveries", "source"
        )
        receipts_df = tagged_df.filter(isnotnull("row_id")).selectExpr(
            "row_id AS id", "fingerprint", "source"
        )
        run_concurrently(
            txn.spark,
            partial(
                txn.append,
                RECIPIENT_SIGHTINGS,
                absent_from(recipient_updates_df, recipients, "cedula"),
            ),
            partial(txn.append, RECIPIENT_RECEIPTS, receipts_df),
        )
        txn.set_note(
            RECIPIENT_RECEIPTS, sorted({source, *txn.note(RECIPIENT_RECEIPTS, [])})
        )

    state_df = _aggregate_recipient_state(_get_unseen_rows(seeds, warehouse, source))
    return write_exactly_once(
        state_df,
        warehouse,
        "new_recipients",
        append_updates,
        schedule,
        key="lot",
        consume_state=materialize_and_validate,
    )


def _get_unseen_rows(seeds: DataFrame, snapshot: Snapshot, source: str) -> DataFrame:
    """Return pending rows not ingested from another source. Changed rows get `versions` = 2.

    Each source has its own state, and a rewritten file starts a new one. Other sources exist only
    after such a rewrite; their receipts record the rows they have already counted.
    """
    first_row = struct(
        col("id").alias("first_id"),
        "nombres_completos",
        "telefono",
        "genero",
        "address.canton",
    )
    deliveries_df = prepare_deliveries_strict(
        to_common_schema(seeds.filter(is_pending()), SEEDS)
    )
    pending_df = deliveries_df.select(
        "id", "cedula", first_row.alias("first"), "fingerprint"
    )
    if set(snapshot.note(RECIPIENT_RECEIPTS, [])) <= {source}:
        return pending_df.withColumn("versions", lit(1))
    other_receipts_df = snapshot.read(RECIPIENT_RECEIPTS).filter(
        col("source") != source
    )
    joined_df = pending_df.join(
        other_receipts_df.selectExpr("id", "fingerprint AS known"), "id", "left"
    )
    versions = when(isnull("known"), 1).otherwise(2).alias("versions")
    return joined_df.filter(~equal_null("known", "fingerprint")).select(
        *pending_df.columns, versions
    )


def _aggregate_recipient_state(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate the stream into state updates keyed by either `cedula` (recipient) or `row_id`.

    Both key types count distinct rows as `deliveries`, so a row id with a count above one has
    changed. A recipient and their rows share a `lot` key so that they are published together.
    """
    row_key = struct(*alias_columns(row_id=col("id"), cedula=lit(None).cast("string")))
    recipient_key = struct(
        *alias_columns(row_id=lit(None).cast("bigint"), cedula=col("cedula"))
    )
    keyed_df = deliveries_df.dropDuplicates(["id", "fingerprint"]).select(
        inline(array(row_key, recipient_key)),
        F.hash("cedula").cast("bigint").alias("lot"),
        "id",
        "first",
        "fingerprint",
        "versions",
    )
    return (
        keyed_df.dropna("all", subset=["row_id", "cedula"])
        .groupBy("row_id", "cedula")
        .agg(
            *alias_columns(
                first=min_by(when(isnull("row_id"), col("first")), "id"),
                deliveries=F.sum("versions"),
                fingerprint=F.min("fingerprint"),
                lot=F.min("lot"),
            )
        )
    )


def new_recipients(snapshot: Snapshot) -> DataFrame:
    """Return the lowest-id row for each registered recipient, regardless of arrival order."""
    updates_df = snapshot.read(RECIPIENT_SIGHTINGS)
    latest_df = deduplicate_by_key(
        updates_df, ["source", "cedula"], "first_id", deliveries=F.max("deliveries")
    )
    return deduplicate_by_key(
        latest_df.drop("source"), "cedula", "first_id", deliveries=F.sum("deliveries")
    )


def stream_recipient_register(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the staged seed rows and return the register of new recipients."""
    warehouse = Warehouse(spark, warehouse_dir)
    recipients = read_table(spark, data_dir, "beneficiario")
    start_query = partial(
        start_recipient_register, warehouse=warehouse, recipients=recipients
    )
    stream_table(warehouse, data_dir, SEEDS.staging_table, start_query, max_rows)
    return new_recipients(warehouse)


def start_monthly_totals(
    grants: DataFrame, warehouse: Warehouse, schedule: Schedule | None = None
) -> StreamingQuery:
    """Start a query that maintains `monthly_totals` of grants by program, crop and delivery month.

    The query deliberately has no watermark: grants arrive months late, and one mistyped future date
    would close every open month. Each micro-batch is merged into the totals, one small row per group.
    """
    measures_df = grants.select(
        "id",
        program_tag().alias("program"),
        reported_crop(),
        *alias_columns(
            month=trunc("fecha_entrega", "month"),
            grants=lit(1),
            amount=col("monto"),
            hectares=col("hectareas_beneficiadas"),
            last_loaded=col("created_at"),
        ),
        fingerprint(grants),
    )
    agg_exprs = alias_columns(
        grants=F.sum("grants"),
        amount=total_or_zero("amount"),
        hectares=total_or_zero("hectares"),
        last_loaded=F.max("last_loaded"),
    )

    def merge_batch(txn: Draft, batch_df: DataFrame) -> None:
        dated_df = batch_df.filter(isnotnull("month")).drop("id", "fingerprint")
        combined_df = dated_df.unionByName(txn.read_or_empty(MONTHLY_TOTALS, dated_df))
        txn.replace(
            MONTHLY_TOTALS,
            combined_df.groupBy("program", "crop", "month").agg(*agg_exprs),
        )

    return write_exactly_once(
        measures_df, warehouse, MONTHLY_TOTALS, merge_batch, schedule
    )


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the grants and return their totals by program, crop and delivery month."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(start_monthly_totals, warehouse=warehouse)
    stream_table(warehouse, data_dir, "beneficio", start_query, max_rows)
    return warehouse.read(MONTHLY_TOTALS)
