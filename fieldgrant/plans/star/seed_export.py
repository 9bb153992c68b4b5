"""End-to-end pipeline from the legacy seed export to the star schema."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from fieldgrant.functions.dates import first_of_january
from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.operators.joins import matching
from fieldgrant.plans.operational import loader
from fieldgrant.plans.staging.load import stage_feed
from fieldgrant.plans.star import dimensions, facts
from fieldgrant.plans.star.dimensions import (
    CROP_DIM,
    ORGANIZATION_DIM,
    PERSON_DIM,
    LOCATION_DIM,
)
from fieldgrant.plans.transform.jobs import normalize_seeds
from fieldgrant.plans.upsert.batches import has_person_name
from fieldgrant.plans.upsert.benefits import (
    DELIVERY_LINKS,
    load_by_upsert,
    standard_seed_benefits,
)
from fieldgrant.programs import REPORTING_DATE, SEEDS, program_tag
from fieldgrant.sources.feeds import SEED_EXPORT
from fieldgrant.sources.lookups import read_cantons, read_crop_catalogue
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse
from fieldgrant.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

REJECTS = "fact_rejects_seed_export"


def seed_csv_to_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Stage, clean and validate the legacy seed export, load its grants, and build the star schema.

    Each of the four layers is committed separately and read by the next. Only missing grants and
    facts are inserted, so an interrupted run can safely be retried.

    Each person gets one grant per pickup date. The export's fields require different rules from the
    daily load: facts use the delivery location, uncatalogued crops are accepted, and only persons
    with land are flagged as seed recipients and linked to an organization. Grants without a location
    or a crop go to `fact_rejects_seed_export`. Returns the facts with their source record ids.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    catalogue = read_crop_catalogue(spark, data_dir)
    records = read_table(spark, data_dir, "feed_records")
    cantons = read_cantons(spark, data_dir)
    layer_writers = (
        lambda draft: stage_feed(draft, records, SEED_EXPORT),
        lambda draft: normalize_seeds(
            draft, draft.read(SEED_EXPORT.table), catalogue, as_of
        ),
        _load_grants,
        lambda draft: _load_facts(draft, catalogue, cantons, as_of),
    )
    for write_layer in layer_writers:
        with warehouse.step() as draft:
            write_layer(draft)

    enriched_facts = facts.read_facts_with_attributes(
        warehouse,
        SEEDS,
        "dim_persona.cedula",
        "dim_persona.nombres_completos AS nombres_apellidos",
        "dim_persona.es_beneficiario_semillas",
        "dim_organizacion.nombre AS organizacion",
        "dim_ubicacion.provincia",
        "dim_cultivo.codigo_cultivo",
    )
    return enriched_facts.join(_granted_rows(warehouse), "beneficio_id").select(
        "id",
        coalesce("cedula", "nombres_apellidos").alias("person_key"),
        "nombres_apellidos",
        "es_beneficiario_semillas",
        "organizacion",
        "place_key",
        "provincia",
        "codigo_cultivo",
        "fecha_beneficio",
        "hectarias_sembradas",
        "valor_monetario",
    )


def _load_grants(draft: Draft) -> None:
    loader.open_store(draft, data_dir=None)
    valid_df, invalid_df = (
        loader.filter_unloaded_staging_rows(draft, draft.read(table), SEEDS)
        for table in ("seed_valid", "seed_invalid")
    )
    person_key = when(has_person_name(), coalesce("cedula", "nombres_completos"))
    batch = standard_seed_benefits(valid_df).withColumn("person", person_key)
    log.info("seed export: %s", load_by_upsert(draft, batch, invalid_df, SEEDS))


def _read_delivery_links(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(DELIVERY_LINKS).filter(col("source") == SEEDS.staging_table)


def _granted_rows(snapshot: Snapshot) -> DataFrame:
    grant_links = _read_delivery_links(snapshot).filter(isnotnull("beneficio_id"))
    return grant_links.select("id", "beneficio_id", "direccion_id", "place_key")


def _load_facts(
    draft: Draft, catalogue: DataFrame, cantons: DataFrame, as_of: date
) -> None:
    grant_locations = _granted_rows(draft).selectExpr(
        "beneficio_id AS id", "direccion_id AS ubicacion_key"
    )
    derived_columns = {"program": program_tag(), "codigo_cultivo": col("tipo_cultivo")}
    new_grant_locations = facts.exclude_existing_grants(
        draft, grant_locations, facts.FACTS
    )
    loaded_grants = (
        loader.read_loaded_grants(draft)
        .withColumns(derived_columns)
        .select(*facts.GRANT_COLUMNS)
    )
    grants = materialize(loaded_grants.join(new_grant_locations, "id"))
    persons = materialize(_person_members(draft, as_of))
    addresses = matching(
        draft.read("direccion"), grants.selectExpr("ubicacion_key AS id"), "id"
    )
    organizations = persons.selectExpr("organizacion_nombre AS asociacion").dropna()
    crops = draft.read("seed_crops").selectExpr(
        "0 AS precedence", "cultivo_id AS id", "codigo_cultivo AS cultivo"
    )
    run_concurrently(
        draft.spark,
        partial(dimensions.extend_calendar, draft, dimensions.grant_histories(grants)),
        partial(PERSON_DIM.extend, draft, persons),
        partial(
            LOCATION_DIM.extend,
            draft,
            dimensions.build_location_dimension(addresses, cantons),
        ),
        partial(
            ORGANIZATION_DIM.extend,
            draft,
            dimensions.build_organization_dimension(organizations),
        ),
        partial(
            CROP_DIM.refresh, draft, dimensions.build_crop_dimension(catalogue, crops)
        ),
    )
    person_keys = facts.person_keys(draft, grants).drop("ubicacion_key")
    resolved_grants = facts.resolve_grants(
        grants, person_keys, facts.crop_keys(draft, catalogued_only=False)
    )
    # This pipeline does not track run numbers, so `load_run` is always 0.
    facts.write_facts(
        draft, resolved_grants.withColumn("load_run", lit(0)), facts.FACTS, REJECTS
    )


def _person_members(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Build person dimension rows from each person's first record in the export."""
    links = _read_delivery_links(snapshot).select(
        "id", "beneficiario_id", "direccion_id", "asociacion"
    )
    persons = snapshot.read("seed_persons").withColumnsRenamed(
        {"first_id": "id", "nombres_apellidos": "nombres_completos"}
    )
    birth_date = first_of_january(as_of.year - col("edad"))
    first_records = materialize(
        deduplicate_by_key(persons.join(links, "id"), "beneficiario_id")
    )
    seed_recipients = first_records.filter("is_seed_recipient")
    return dimensions.build_person_dimension(
        first_records.withColumn("fecha_nacimiento", birth_date),
        seed_recipients.select("beneficiario_id", "asociacion"),
        seed_recipients.select("beneficiario_id", lit(True).alias("got_seeds")),
        as_of,
    )
