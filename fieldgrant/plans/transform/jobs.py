"""Transform jobs from pending staged rows to entity tables: clean, validate, enrich, normalize."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit

from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.reshape import explode_named_rows, union_all
from fieldgrant.plans.transform import cleaning, entities, validation
from fieldgrant.plans.transform.enrichment import with_crop_attributes
from fieldgrant.programs import FERTILIZER, REPORTING_DATE, SEEDS
from fieldgrant.sources.deliveries import is_pending
from fieldgrant.sources.ledger import with_fingerprint
from fieldgrant.sources.lookups import read_crop_catalogue
from fieldgrant.sources.warehouse import Draft, Warehouse, WriteResult
from fieldgrant.workspace import run_concurrently

log = logging.getLogger(__name__)

SEED_BENEFIT_COLUMNS = """
    numero_acta documento proceso fecha_retiro anio hectarias_beneficiadas precio_unitario
    inversion quintil score_quintil responsable_agencia cedula_jefe_sucursal sucursal observacion
    estado es_duplicado""".split()
FERTILIZER_BENEFIT_COLUMNS = """
    fecha_entrega anio cultivo hectareas fertilizante_nitrogenado npk_elementos_menores
    organico_foliar precio_kit lugar_entrega observacion""".split()


def judge_seeds(
    draft: Draft, staged: DataFrame, as_of: date, keep_invalid: bool = False
) -> WriteResult:
    """Clean, standardize and validate seed rows into `seed_valid` and `seed_invalid`."""
    validated = (
        cleaning.clean_seeds(with_fingerprint(staged), as_of)
        .transform(cleaning.standardize_seeds)
        .transform(validation.validate_leniently)
    )
    metrics = validation.lenient_counts()
    return validation.split_by_validity(draft, validated, "seed", metrics, keep_invalid)


def judge_fertilizer(
    draft: Draft, staged: DataFrame, as_of: date, keep_invalid: bool = False
) -> WriteResult:
    """Clean and validate fertilizer rows into `fertilizer_valid` and `fertilizer_invalid`."""
    cleaned = cleaning.clean_fertilizer(with_fingerprint(staged), as_of)
    validated = validation.validate_fertilizer(cleaned)
    metrics = cleaning.correction_counts()
    return validation.split_by_validity(
        draft, validated, "fertilizer", metrics, keep_invalid
    )


def write_entities(draft: Draft, prefix: str, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the `<prefix>_<name>` tables concurrently and log their row counts."""
    writes = [
        partial(draft.replace, f"{prefix}_{name}", df) for name, df in tables.items()
    ]
    counts = [result.count for result in run_concurrently(draft.spark, *writes)]
    log.info("%s entities: %s", prefix, dict(zip(tables, counts, strict=True)))


def seed_transform_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean, standardize and leniently validate pending seed rows, and normalize the valid ones.

    Writes `seed_valid` and `seed_invalid`. Valid rows with a person name populate `seed_persons`,
    `seed_places`, `seed_organizations`, `seed_crops`, `seed_recipients` (persons with land) and
    `seed_benefits`. Returns the benefits with their foreign keys.
    """
    pending = cleaning.read_staged(spark, data_dir, SEEDS).filter(is_pending())
    with Warehouse(spark, warehouse_dir).update() as draft:
        normalize_seeds(draft, pending, read_crop_catalogue(spark, data_dir), as_of)
    return draft.read("seed_benefits").select(
        "id",
        "person_key",
        "person_first_id",
        "place_key",
        "organizacion",
        "tipo_cultivo",
        "clasificacion_economica",
        "fecha_retiro",
        "hectarias_beneficiadas",
        "inversion",
    )


def normalize_seeds(
    draft: Draft, staged: DataFrame, catalogue: DataFrame, as_of: date
) -> None:
    """Validate staged seed rows and write the tables listed in `seed_transform_job`."""
    key_columns = {
        "cedula": col("cedula_corregida"),
        "person_key": coalesce("cedula_corregida", "nombres_apellidos"),
        "place_key": entities.place_key("localidad"),
        "codigo_cultivo": col("tipo_cultivo"),
    }
    judge_seeds(draft, staged, as_of)
    valid_rows = (
        draft.read("seed_valid").filter(entities.has_name()).withColumns(key_columns)
    )
    entity_tables = {
        "persons": entities.seed_persons(valid_rows),
        "places": entities.seed_places(valid_rows),
        "organizations": entities.extract_organizations(valid_rows, "organizacion"),
        "crops": entities.crops(valid_rows, "tipo_cultivo", catalogue),
    }
    write_entities(draft, "seed", entity_tables)
    recipients = draft.read("seed_persons").filter("is_seed_recipient")
    dependent_tables = {
        "recipients": recipients.select("person_key", "first_id", "hectarias_totales"),
        "benefits": _seed_benefits(draft, valid_rows, catalogue),
    }
    write_entities(draft, "seed", dependent_tables)


def _seed_benefits(draft: Draft, rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build seed benefit rows. Locations, organizations and crops link by natural key, without a join."""
    persons = draft.read("seed_persons").selectExpr(
        "person_key", "first_id AS person_first_id"
    )
    enriched = with_crop_attributes(rows, catalogue, ["clasificacion_economica"])
    return skew_join(enriched, persons, "person_key").select(
        "id",
        "person_key",
        "person_first_id",
        "place_key",
        "organizacion",
        "tipo_cultivo",
        lit(SEEDS.tag).alias("tipo_beneficio"),
        "clasificacion_economica",
        *SEED_BENEFIT_COLUMNS,
    )


def extract_fertilizer_entities(
    rows: DataFrame, catalogue: DataFrame
) -> dict[str, DataFrame]:
    """Extract entity tables from valid fertilizer rows with a `person`, keeping the first row per key."""
    named_rows = rows.filter(isnotnull("nombres_apellidos"))
    recipient_keys = ["cedula", "nombres_apellidos"]
    person_attributes = named_rows.select(
        "person", "id", *entities.PERSON_TEXT_COLUMNS, "edad"
    )
    return {
        "persons": deduplicate_by_key(person_attributes, "person"),
        "recipients": deduplicate_by_key(
            named_rows.select(*recipient_keys, "id", "hectareas"), recipient_keys
        ),
        "organizations": entities.extract_organizations(rows, "asociaciones"),
        "places": entities.extract_fertilizer_locations(rows),
        "crops": entities.crops(rows, "cultivo", catalogue),
    }


def fertilizer_transform_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean and validate pending fertilizer rows, and normalize the valid ones.

    Writes the tables `fertilizer_invalid`, `_benefits`, `_persons`, `_recipients`,
    `_organizations`, `_places` and `_crops`, and returns the row count of each. Benefits reference
    the other tables by their natural keys.
    """
    pending = cleaning.read_staged(spark, data_dir, FERTILIZER).filter(is_pending())
    with Warehouse(spark, warehouse_dir).update() as draft:
        judge_fertilizer(draft, pending, as_of)
        person_key = entities.person_natural_key("nombres_apellidos")
        valid_rows = draft.read("fertilizer_valid").withColumn("person", person_key)
        tables = {
            "benefits": valid_rows.select(
                "id",
                "person",
                "asociaciones",
                "canton",
                "parroquia",
                "recinto",
                lit(FERTILIZER.tag).alias("tipo_beneficio"),
                *FERTILIZER_BENEFIT_COLUMNS,
            ),
            **extract_fertilizer_entities(
                valid_rows, read_crop_catalogue(spark, data_dir)
            ),
        }
        write_entities(draft, "fertilizer", tables)

    table_names = ["invalid", *tables]
    written_rows = union_all(
        draft.read(f"fertilizer_{name}").select(lit(name).alias("table"))
        for name in table_names
    )
    counts = {
        name: {"row_count": count_if(col("table") == name)} for name in table_names
    }
    return written_rows.select(explode_named_rows("entity", counts))
