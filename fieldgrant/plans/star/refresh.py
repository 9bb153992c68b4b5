"""Daily pipeline: load pending deliveries into the operational tables, then the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fieldgrant.functions.text import fill_null
from fieldgrant.operators.batching import ROWS_PER_BATCH
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.operational import loader
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.loader import FERTILIZER_ROUTE, SEED_ROUTE, load_star
from fieldgrant.plans.star.person_summary import update_person_summary
from fieldgrant.programs import FERTILIZER, PROGRAMS, SEEDS
from fieldgrant.sources.changes import ChangeReader
from fieldgrant.sources.deliveries import to_common_schema
from fieldgrant.sources.ledger import LEDGER
from fieldgrant.sources.warehouse import Draft, Warehouse


def staging_to_star_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load all four programs' pending deliveries, then update the star schema and person summary.

    The three stages commit sequentially, with grants and facts in batches of at most `max_rows`.
    Each stage reads only the input added since the last run, so an interrupted run is safe to
    rerun and a run with no new input commits nothing. The number of rows written to each table
    is logged.

    Returns the seed and fertilizer facts, each with its source table and row id.
    `is_new_recipient` is true if the person was inserted by one of this warehouse's loads.
    """

    def prepare_tables(txn: Draft) -> None:
        loader.open_store(txn, data_dir)
        staging_tables = (program.staging_table for program in PROGRAMS)
        txn.adopt(data_dir, *staging_tables, "canton_provincia", "catalogo_cultivos")

    warehouse = Warehouse(spark, warehouse_dir)
    reader = ChangeReader(warehouse, "daily_load", data_dir)
    changes = {program: reader.changes(program.staging_table) for program in PROGRAMS}
    if any(changes.values()):
        deliveries = union_all(
            to_common_schema(changes[program].rows, program) for program in PROGRAMS
        )
        # A single load in precedence order is equivalent to four sequential loads in that order.
        loader.load_pending(warehouse, deliveries, PROGRAMS, prepare_tables, max_rows)
        with warehouse.update() as txn:
            reader.acknowledge(txn)
    load_star(
        warehouse, warehouse.root, [SEED_ROUTE, FERTILIZER_ROUTE], max_rows=max_rows
    )
    with warehouse.step() as txn:
        update_person_summary(txn, warehouse.root)

    ledger = warehouse.read(LEDGER)
    fact_rows = warehouse.read(facts.FACTS).filter(
        col("tipo_beneficio").isin(SEEDS.tag, FERTILIZER.tag)
    )
    return facts.with_attributes(
        warehouse,
        _with_sources(fact_rows, ledger),
        "dim_persona.cedula",
        "dim_persona.es_beneficiario_semillas",
        "dim_ubicacion.provincia",
        "dim_organizacion.nombre AS organizacion",
        "dim_cultivo.codigo_cultivo",
    ).select(
        *alias_columns(
            source=fill_null("source", "beneficio"),
            source_id=coalesce("id", "beneficio_id"),
            program=col("tipo_beneficio"),
            cedula=col("cedula"),
            is_new_recipient=loader.is_newcomer(ledger, "beneficiario_id"),
        ),
        "es_beneficiario_semillas",
        "provincia",
        "organizacion",
        "codigo_cultivo",
        "fecha_beneficio",
        "hectarias_sembradas",
        "valor_monetario",
    )


def _with_sources(fact_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ledger's `source` and `id`. Facts below its minimum `beneficio_id` skip the join."""
    entries = ledger.select("beneficio_id", "source", "id")
    min_id = entries.agg(F.min("beneficio_id")).first()[0]
    is_recent = fill_null(col("beneficio_id") >= min_id, False)
    with_lineage = fact_rows.filter(is_recent).join(entries, "beneficio_id", "left")
    return union_all([with_lineage, fact_rows.filter(~is_recent)])
