"""Staging-to-operational load jobs: one per program, plus the full ETL run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
)

from fieldgrant.functions.numbers import safe_percent, total_or_zero
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.batching import ROWS_PER_BATCH
from fieldgrant.operators.reshape import constant_rows, alias_columns, union_all
from fieldgrant.plans.operational import loader
from fieldgrant.plans.operational.intake import OK, prepare_deliveries_lenient
from fieldgrant.plans.staging.load import MIN_STAGED_ROWS, refresh_staging
from fieldgrant.programs import (
    FERTILIZER,
    MECHANIZATION,
    PLANTS,
    PROGRAMS,
    SEEDS,
    Program,
)
from fieldgrant.sources.deliveries import to_common_schema, read_deliveries
from fieldgrant.sources.ledger import LEDGER
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse

# Minimum percentage of a program's staged rows that must load as grants to pass verification.
MIN_SUCCESS_PCT = 80


def _load_program(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    dry_run: bool,
    max_rows: int,
    program: Program,
    *detail_columns: str,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = read_deliveries(spark, data_dir, [program])
    if dry_run:
        prepared = prepare_deliveries_lenient(
            loader.filter_unloaded_deliveries(warehouse, deliveries, [program])
        )
        return prepared.groupBy("status", "tipo_cultivo").agg(
            count("*").alias("pending")
        )

    def init_tables(txn: Draft) -> None:
        loader.open_store(txn, data_dir)
        txn.adopt(data_dir, program.staging_table)

    loader.load_pending(warehouse, deliveries, [program], init_tables, max_rows)
    return loader.read_outcomes(warehouse, program).selectExpr(
        "id",
        "status",
        "recipient.cedula",
        "is_new_recipient",
        "recipient.nombres_completos",
        "grant.tipo_cultivo",
        "grant.monto",
        "grant.hectareas_beneficiadas AS hectareas",
        "grant.fecha_entrega",
        "grant.anio_beneficio AS anio",
        *detail_columns,
    )


def seed_staging_to_operational(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load pending seed deliveries as grants, using the unit price as the grant amount.

    Missing addresses, recipients, associations, memberships and crops are inserted.
    A backlog larger than `max_rows` is committed in batches of that size, in id order.
    Returns each row's outcome, read back from the written tables. A dry run writes nothing and
    returns pending row counts by expected status and crop.
    """
    detail_columns = ("detail.numero_acta", "detail.variedad", "detail.entrega")
    return _load_program(
        spark, data_dir, warehouse_dir, dry_run, max_rows, SEEDS, *detail_columns
    )


def fertilizer_staging_to_operational(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load pending fertilizer deliveries as grants, using the kit price as the grant amount.

    Works like `seed_staging_to_operational`. Each grant's detail row includes the total units
    across the three fertilizer types.
    """
    detail_columns = ("grant.lugar_entrega", "detail.total_units")
    return _load_program(
        spark, data_dir, warehouse_dir, dry_run, max_rows, FERTILIZER, *detail_columns
    )


def plant_staging_to_operational(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load pending cacao plant deliveries as grants, using the price per plant as the grant amount.

    Works like `seed_staging_to_operational`. A missing full name is built from given names and
    surnames, and a missing crop defaults to cacao.
    """
    detail_columns = ("detail.actas", "detail.contratista", "detail.entrega")
    return _load_program(
        spark, data_dir, warehouse_dir, dry_run, max_rows, PLANTS, *detail_columns
    )


def mechanization_staging_to_operational(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load pending mechanization services as undated grants, using the investment as the amount.

    Works like `seed_staging_to_operational`. Each grant's detail row includes the plot's numeric
    coordinates.
    """
    detail_columns = ("detail.estado", "detail.cu_ha", "detail.x", "detail.y")
    return _load_program(
        spark,
        data_dir,
        warehouse_dir,
        dry_run,
        max_rows,
        MECHANIZATION,
        *detail_columns,
    )


def full_etl_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_staged_rows: int = MIN_STAGED_ROWS,
    stop_on_low_volume: bool = False,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stage the four program sheets, load them into the operational tables and verify the load.

    In a new warehouse the operational tables start empty. The job is idempotent: a rerun after a
    completed or interrupted run loads only the missing rows. Returns the `verify_load` report.

    Raises:
        ChangedInputError: A record reuses the id of a different record loaded by an earlier run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_staging(
        warehouse,
        read_table(spark, data_dir, "feed_records"),
        min_staged_rows=min_staged_rows,
        stop_on_low_volume=stop_on_low_volume,
    )
    deliveries = union_all(
        to_common_schema(warehouse.read(program.staging_table), program)
        for program in PROGRAMS
    )
    init_tables = partial(loader.open_store, data_dir=None)
    loader.load_pending(warehouse, deliveries, PROGRAMS, init_tables, max_rows)
    return verify_load(warehouse, deliveries)


def verify_load(snapshot: Snapshot, deliveries: DataFrame) -> DataFrame:
    """Reconcile staged rows against loaded grants and failures, per program and in a TOTAL row.

    The report also includes recipients, hectares and a pass/fail flag. Each metric is computed
    from its own source table, so a dropped row causes a count mismatch and fails its program.
    Grants whose rows are no longer staged belong to earlier runs and are excluded.
    """
    join_keys = ["source", "id", "fingerprint"]
    ledger = snapshot.read(LEDGER).join(
        deliveries.select(*join_keys), join_keys, "left_semi"
    )
    grant_ids = ledger.select(col("beneficio_id").alias("id"))
    grants = (
        loader.read_loaded_grants(snapshot)
        .join(grant_ids, "id", "left_semi")
        .select(
            col("tipo_beneficio").alias("program"),
            "beneficiario_id",
            col("hectareas_beneficiadas").alias("hectares"),
        )
    )
    tag_by_source = create_map(
        *(lit(name) for p in PROGRAMS for name in (p.staging_table, p.tag))
    )
    failures = ledger.filter(col("status") != OK)
    combined = union_all(
        [
            deliveries.select("program", lit(True).alias("is_staged")),
            failures.select(tag_by_source[col("source")].alias("program"), "status"),
            grants,
            # Add a placeholder row per program so programs with no deliveries are still reported.
            constant_rows(
                snapshot.spark, "program", (program.tag for program in PROGRAMS)
            ),
        ]
    )
    success_pct = fill_null(
        safe_percent(count("beneficiario_id"), count("is_staged")), 0.0
    )
    counts_match = count("is_staged") == count("beneficiario_id") + count("status")
    with_total = combined.withColumn("program", explode(array("program", lit("TOTAL"))))
    return with_total.groupBy("program").agg(
        *alias_columns(
            staged=count("is_staged"),
            grants=count("beneficiario_id"),
            failed=count("status"),
            recipients=count_distinct("beneficiario_id"),
            hectares=total_or_zero("hectares"),
            success_pct=success_pct,
            passed=counts_match & (success_pct >= MIN_SUCCESS_PCT),
        )
    )
