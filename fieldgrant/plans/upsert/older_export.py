"""End-to-end pipeline that loads the legacy fertilizer export from raw records into grants."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from fieldgrant.functions.text import null_if_in, trimmed
from fieldgrant.operators.joins import skew_join
from fieldgrant.plans.operational import loader
from fieldgrant.plans.staging.load import stage_feed
from fieldgrant.plans.transform import cleaning, validation
from fieldgrant.plans.transform.enrichment import with_crop_attributes
from fieldgrant.plans.transform.jobs import extract_fertilizer_entities, write_entities
from fieldgrant.plans.upsert.benefits import load_by_upsert
from fieldgrant.programs import OLDER_FERTILIZER, REPORTING_DATE
from fieldgrant.sources.deliveries import to_common_schema
from fieldgrant.sources.feeds import FERTILIZER_EXPORT
from fieldgrant.sources.ledger import with_fingerprint
from fieldgrant.sources.lookups import read_crop_catalogue
from fieldgrant.sources.records import EMPTY_CELLS
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from fieldgrant.workspace import run_concurrently, temporary_steps

PREFIX = "fertilizer_csv"

# Maps export columns to fertilizer sheet columns so the sheet's cleaning rules can be reused.
SHEET_COLUMN_MAPPING = {
    "organizacion": "asociaciones",
    "localidad": "recinto",
    "tipo_cultivo": "cultivo",
    "coordenada_x": "coord_x",
    "coordenada_y": "coord_y",
    "hectarias_beneficiadas": "hectareas",
}
ADMIN_COLUMNS = ("numero_acta", "responsable_agencia", "sucursal", "observacion")


def validate_export(staging_df: DataFrame, as_of: date) -> DataFrame:
    """Clean the export's rows, cap their areas, and apply lenient validation.

    `loaded` is true for valid rows with a non-null name. `person` is null for all other rows.
    """
    cleaned_df = (
        cleaning.clean_fertilizer(
            with_fingerprint(staging_df).withColumnsRenamed(SHEET_COLUMN_MAPPING), as_of
        )
        .withColumnsRenamed(
            {
                sheet_col: export_col
                for export_col, sheet_col in SHEET_COLUMN_MAPPING.items()
            }
        )
        .withColumns(
            {name: null_if_in(trimmed(name), EMPTY_CELLS) for name in ADMIN_COLUMNS}
        )
    )
    is_loadable = col("es_valido") & isnotnull("nombres_apellidos")
    person_key = when(is_loadable, coalesce("cedula_corregida", "nombres_apellidos"))
    validated_df = validation.validate_leniently(cleaning.cap_areas(cleaned_df))
    return validated_df.withColumns({"loaded": is_loadable, "person": person_key})


def fertilizer_csv_to_operational(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Stage, clean and validate the legacy fertilizer export, and load its valid rows as grants.

    In a new warehouse the operational tables start empty. Invalid rows are written to
    `fertilizer_csv_invalid`, and loaded rows populate `fertilizer_csv_persons`, `_recipients`,
    `_organizations`, `_places` and `_crops`. Every row is recorded in the ledger, so reruns are
    idempotent. Returns each cleaned row with its validation result. Rows marked `loaded` also get
    the ID of the person's first row and the crop's economic classification.
    """
    program = OLDER_FERTILIZER
    catalogue_df = read_crop_catalogue(spark, data_dir)
    with temporary_steps(spark), Warehouse(spark, warehouse_dir).update() as txn:
        stage_feed(txn, read_table(spark, data_dir, "feed_records"), FERTILIZER_EXPORT)
        validated_df = validate_export(txn.read(program.staging_table), as_of)
        correction_counts = cleaning.correction_counts()
        all_rows_df = validation.split_by_validity(
            txn, validated_df, PREFIX, correction_counts
        ).rows

        loader.open_store(txn, data_dir=None)
        corrected_df = all_rows_df.withColumn("cedula", col("cedula_corregida"))
        new_df = loader.filter_unloaded_staging_rows(txn, corrected_df, program)
        valid_df = new_df.filter("es_valido")
        invalid_df = new_df.filter(~col("es_valido"))
        sheet_df = corrected_df.filter("loaded").withColumnsRenamed(
            SHEET_COLUMN_MAPPING
        )
        run_concurrently(
            spark,
            partial(
                write_entities,
                txn,
                PREFIX,
                extract_fertilizer_entities(sheet_df, catalogue_df),
            ),
            partial(
                load_by_upsert,
                txn,
                to_common_schema(valid_df, program),
                invalid_df,
                program,
            ),
        )

    persons_df = txn.read(f"{PREFIX}_persons").selectExpr(
        "person", "id AS person_first_id"
    )
    with_crop_code_df = skew_join(all_rows_df, persons_df, "person").withColumn(
        "codigo_cultivo", when(col("loaded"), col("tipo_cultivo"))
    )
    return with_crop_attributes(
        with_crop_code_df, catalogue_df, ["clasificacion_economica"]
    ).select(
        "id",
        "numero_acta",
        "organizacion",
        "nombres_apellidos",
        "cedula",
        "telefono",
        "genero",
        "edad",
        "coordenada_x",
        "coordenada_y",
        "canton",
        "parroquia",
        "localidad",
        "hectarias_totales",
        "hectarias_beneficiadas",
        "tipo_cultivo",
        "cantidad_sacos",
        "precio_unitario",
        "costo_total",
        "responsable_agencia",
        "sucursal",
        "fecha_entrega",
        "anio",
        "observacion",
        "cedula_corregida",
        "es_valido",
        "errors",
        "loaded",
        "person_first_id",
        "clasificacion_economica",
    )
