"""Star schema load jobs: seeds, fertilizer, and all programs with reject retries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fieldgrant.operators.batching import ROWS_PER_BATCH
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.dimensions import crop_dimension_load
from fieldgrant.plans.star.loader import (
    ALL_PROGRAMS_ROUTE,
    last_run,
    load_fertilizer_facts,
    load_seed_facts,
    load_star,
)
from fieldgrant.plans.star.person_summary import update_person_summary
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources.warehouse import Snapshot, Warehouse

# Cutoffs for two-run loads: the first run only reads grants created before the cutoff date.
FIRST_RUN_DATE = date(2024, 1, 1)
CATCH_UP_DATE = date(2025, 1, 1)


def seed_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the operational tables: five dimensions, then the seed facts.

    A seed grant is loaded if it has a date, a catalogued crop, and a recipient with an
    address. Returns the loaded facts with their dimension attributes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_seed_facts(warehouse, data_dir)
    return facts.read_facts_with_attributes(
        warehouse,
        SEEDS,
        "dim_persona.cedula",
        "dim_ubicacion.ubicacion_id AS direccion_id",
        "dim_ubicacion.provincia",
        "dim_organizacion.nombre AS organizacion",
        "dim_cultivo.codigo_cultivo",
    ).select(
        "beneficio_id",
        "persona_key",
        "ubicacion_key",
        "organizacion_key",
        "cedula",
        "direccion_id",
        "provincia",
        "organizacion",
        "codigo_cultivo",
        "hectarias_sembradas",
        "valor_monetario",
        "fecha_beneficio",
        "anio",
        "mes",
        "trimestre",
    )


def fertilizer_star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run_date: date = FIRST_RUN_DATE,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load fertilizer grants in two runs: those created before `first_run_date`, then the rest.

    Each run appends only grants not yet loaded, in batches of at most `max_rows`. Returns the
    facts with the `load_run` that added them, the ISO weekday, and Spanish day and month names.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_fertilizer_facts(warehouse, data_dir, first_run_date, max_rows)
    load_fertilizer_facts(warehouse, data_dir, None, max_rows)
    return facts.read_facts_with_attributes(
        warehouse,
        FERTILIZER,
        "dim_persona.cedula",
        "dim_persona.direccion_id",
        "dim_organizacion.nombre AS organizacion",
        "dim_cultivo.codigo_cultivo",
        "dim_tiempo.dia_semana_iso AS dia_semana",
        "dim_tiempo.nombre_dia_es AS nombre_dia",
        "dim_tiempo.nombre_mes_es AS nombre_mes",
    ).select(
        "beneficio_id",
        "load_run",
        "cedula",
        "direccion_id",
        "organizacion",
        "codigo_cultivo",
        "hectarias_sembradas",
        "valor_monetario",
        "fecha_beneficio",
        "dia_semana",
        "nombre_dia",
        "nombre_mes",
    )


def star_reject_retry(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run_date: date = CATCH_UP_DATE,
    max_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Load pending grants for all programs and retry rejects against an extended crop dimension.

    The initial run loads grants created before `first_run_date`, using the catalogued crops.
    Crops found in staged deliveries are then added to the dimension, and a second run processes
    the remaining grants and the rejects. Both runs update the person summary.

    Returns every grant with its current and first-run outcomes, plus its fact values if loaded.
    """

    def run_incremental_load(created_before: date | None) -> Warehouse:
        warehouse = Warehouse(spark, root)
        load_star(
            warehouse, data_dir, [ALL_PROGRAMS_ROUTE], False, created_before, max_rows
        )
        with warehouse.step() as txn:
            update_person_summary(txn, data_dir, created_before)
        return warehouse

    initial_warehouse = Warehouse(spark, warehouse_dir)
    root = initial_warehouse.root
    if not last_run(initial_warehouse, ALL_PROGRAMS_ROUTE):
        run_incremental_load(first_run_date)
    crop_dimension_load(spark, data_dir, root)
    return _outcomes(run_incremental_load(None))


def _outcomes(tables: Snapshot) -> DataFrame:
    loaded = facts.read_facts_with_attributes(
        tables,
        None,
        "dim_persona.cedula",
        "dim_ubicacion.provincia",
        "dim_organizacion.nombre AS organizacion",
        "dim_cultivo.codigo_cultivo",
    ).withColumn("outcome", lit(facts.LOADED))
    outcome_columns = ("beneficio_id", "tipo_beneficio", "outcome", "load_run")
    latest = union_all(
        [loaded, tables.read(ALL_PROGRAMS_ROUTE.rejects).select(*outcome_columns)]
    )
    in_first_run = col("load_run") == 1
    archived_rejects = tables.read(ALL_PROGRAMS_ROUTE.past_rejects).filter(in_first_run)
    first_outcomes = archived_rejects.groupBy("beneficio_id").agg(
        F.max("outcome").alias("first_outcome")
    )
    return latest.join(first_outcomes, "beneficio_id", "left").select(
        "beneficio_id",
        *alias_columns(
            program=col("tipo_beneficio"),
            first_outcome=when(in_first_run, col("outcome")).otherwise(
                col("first_outcome")
            ),
            outcome=col("outcome"),
            load_run=when(col("outcome") == facts.LOADED, col("load_run")),
        ),
        "cedula",
        "provincia",
        "organizacion",
        "codigo_cultivo",
        "cultivo_key",
        "fecha_beneficio",
        "hectarias_sembradas",
        "valor_monetario",
    )
