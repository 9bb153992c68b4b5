"""Person, location and organization upserts. Unlike `registers`, these update existing rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from fieldgrant.functions.numbers import parse_double
from fieldgrant.functions.text import fill_null, tidied
from fieldgrant.operators.dedupe import deduplicate_by_key, last_non_null
from fieldgrant.operators.keys import assign_ids
from fieldgrant.operators.merge import INSERTED, MergePolicy
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.transform.cleaning import clean_text_columns
from fieldgrant.plans.transform.entities import organization_kind, place_key
from fieldgrant.plans.upsert import names
from fieldgrant.plans.upsert.batches import (
    PERSON_FIELDS,
    read_pending_batch,
    with_person_key,
)
from fieldgrant.plans.upsert.matching import match_persons, clean_addresses
from fieldgrant.programs import FERTILIZER, SEEDS, Program
from fieldgrant.sources.keyed import KeyedTable, MergeResult
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Warehouse
from fieldgrant.workspace import materialize

PERSONS = KeyedTable("beneficiario", "id")
ORGANIZATIONS = KeyedTable("organizacion", "nombre")
LOCATIONS = KeyedTable("ubicacion", "place_key")

# Per-program merge policy for the coordinates of an existing location.
COORDINATE_POLICIES = {
    SEEDS.tag: MergePolicy.OVERWRITE,
    FERTILIZER.tag: MergePolicy.FILL,
}


def upsert_persons(
    draft: Draft, batch: DataFrame, *gap_fillers: str
) -> tuple[MergeResult, DataFrame]:
    """Merge the batch's named persons into `beneficiario`; null never overwrites a value.

    Persons are matched against the pre-merge table by national id, falling back to name. If
    several match one recipient, each field takes their latest non-null value. The batch columns
    listed in `gap_fillers` are only used where the existing value is null.

    Returns:
        The merge result, whose rows include the batch's `staging_id`, and a DataFrame mapping each
        `person` in the batch to its `beneficiario_id`.
    """
    existing = draft.read("beneficiario")
    persons = with_person_key(batch).select(
        "person", "id", *PERSON_FIELDS, *gap_fillers
    )
    deduplicated = materialize(
        deduplicate_by_key(persons.filter(isnotnull("person")), "person")
    )
    use_index = names.should_use_index(draft, deduplicated)
    name_candidates = (
        PERSONS.rows_for(draft, names.find_ids_by_name(draft, deduplicated))
        if use_index
        else existing
    )
    matched = match_persons(deduplicated, existing, name_candidates)
    max_id = draft.highest_id("beneficiario")
    resolved = materialize(assign_ids(matched, "beneficiario_id", "id", max_id))

    policies = dict.fromkeys(PERSON_FIELDS, MergePolicy.UPDATE) | dict.fromkeys(
        gap_fillers, MergePolicy.FILL
    )
    changes = resolved.groupBy(col("beneficiario_id").alias("id")).agg(
        *(last_non_null(field).alias(field) for field in policies),
        F.max("id").alias("staging_id"),
    )
    merged = PERSONS.merge(draft, changes, policies)
    if use_index and merged.count:
        names.index_merged_rows(draft, merged.rows)
    return merged, resolved.select("person", "beneficiario_id")


def extract_incoming_locations(rows: DataFrame, source_table: str) -> DataFrame:
    """Deduplicate cleaned rows by `place_key`, keeping the first row's coordinates."""
    with_location_key = rows.filter(isnotnull("canton")).withColumn(
        "place_key", place_key("recinto")
    )
    deduplicated = deduplicate_by_key(
        with_location_key.select("place_key", "id", "coord_x", "coord_y"), "place_key"
    )
    return deduplicated.select(
        "place_key",
        *alias_columns(
            x=parse_double("coord_x"),
            y=parse_double("coord_y"),
            created_by=lit(source_table),
        ),
    )


def upsert_places(
    draft: Draft, batch: DataFrame, program: Program, addresses: DataFrame
) -> MergeResult:
    """Upsert the batch's locations, initializing the table from the cleaned `addresses` if needed."""
    if not draft.has(LOCATIONS.table):
        draft.replace(
            LOCATIONS.table, extract_incoming_locations(addresses, "direccion")
        )
    policies = dict.fromkeys(("x", "y"), COORDINATE_POLICIES[program.tag])
    return LOCATIONS.merge(
        draft, extract_incoming_locations(batch, program.staging_table), policies
    )


def upsert_organizations(
    draft: Draft, batch: DataFrame, memberships: DataFrame
) -> MergeResult:
    """Upsert the batch's organizations, initializing the table from `memberships` if needed."""

    def add_type_and_id(organizations: DataFrame, max_id: int) -> DataFrame:
        with_type = organizations.withColumn(
            "tipo_organizacion", organization_kind("nombre")
        )
        return assign_ids(with_type, "id", "nombre", max_id)

    if not draft.has(ORGANIZATIONS.table):
        existing_names = (
            memberships.select(tidied("asociacion").alias("nombre")).dropna().distinct()
        )
        draft.replace(ORGANIZATIONS.table, add_type_and_id(existing_names, max_id=0))
    incoming = batch.groupBy(col("asociacion").alias("nombre")).agg(
        count("*").alias("incoming_rows")
    )
    enrich_rows = partial(add_type_and_id, max_id=draft.highest_id(ORGANIZATIONS.table))
    return ORGANIZATIONS.merge(draft, incoming.dropna(), {}, enrich_rows)


def person_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert persons from the pending seed rows into the recipient registry.

    Returns the merged registry with each row's `action`. `ref_id` is the recipient's id, or the
    staging id for inserted rows.
    """
    with Warehouse(spark, warehouse_dir).update() as draft:
        draft.adopt(data_dir, "beneficiario")
        merged, _ = upsert_persons(draft, read_pending_batch(spark, data_dir, SEEDS))
    ref_id = when(col("action") == INSERTED, col("staging_id")).otherwise(col("id"))
    return merged.whole_table().select("action", ref_id.alias("ref_id"), *PERSON_FIELDS)


def place_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert locations from the pending seed rows, then from the pending fertilizer rows.

    Seed rows overwrite a location's coordinates; fertilizer rows only fill nulls. Returns the
    location table, including the source table that each location first came from.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    addresses = clean_addresses(read_table(spark, data_dir, "direccion"))
    for program in (SEEDS, FERTILIZER):
        with warehouse.step() as draft:
            upsert_places(
                draft, read_pending_batch(spark, data_dir, program), program, addresses
            )
    return warehouse.read(LOCATIONS.table)


def organization_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert organizations from the pending seed and fertilizer rows, ignoring case.

    Returns every organization with its type, `action` and incoming row count.
    """
    batch = read_pending_batch(spark, data_dir, SEEDS, FERTILIZER)
    memberships = read_table(spark, data_dir, "beneficiario_asociacion")
    with Warehouse(spark, warehouse_dir).update() as draft:
        merged = upsert_organizations(draft, batch, memberships)
    incoming_count = fill_null("incoming_rows", 0).alias("incoming_rows")
    return merged.whole_table().select(
        "nombre", "tipo_organizacion", "action", incoming_count
    )
