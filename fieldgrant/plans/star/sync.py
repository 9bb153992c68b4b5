"""Incrementally sync the five dimension tables with the operational tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from fieldgrant.operators.joins import absent_from, matching, prefilter_by_keys
from fieldgrant.operators.reshape import union_all
from fieldgrant.plans.star import dimensions, facts
from fieldgrant.plans.star.dimensions import (
    CROP_DIM,
    ORGANIZATION_DIM,
    PERSON_DIM,
    LOCATION_DIM,
)
from fieldgrant.sources import store
from fieldgrant.sources.changes import ChangeReader, Changes
from fieldgrant.sources.keyed import MergeResult
from fieldgrant.sources.lookups import read_cantons, read_crop_catalogue
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, WriteResult
from fieldgrant.workspace import materialize, run_concurrently

PERSON_KEY = "beneficiario_id"


def sync_dimensions(
    txn: Draft, data_dir: str, refresh: bool, created_before: date | None, as_of: date
) -> dict[str, int]:
    """Sync dimensions with source changes since the last call; return rows written per table.

    Args:
        txn: A transaction on the target warehouse. The star schema need not exist yet.
        data_dir: The directory containing the operational and lookup tables.
        refresh: Whether to update existing rows' attributes. If not, only their seed flags are set.
        created_before: Cutoff date; grants created later are excluded from this run.
        as_of: The reference date for calculating ages.
    """
    # Insert-only loads use separate bookmarks so that a later refresh still sees the changes.
    spark = txn.spark
    job_name = "dimension_refresh" if refresh else "dimension_extension"
    reader = ChangeReader(txn, job_name, data_dir, as_of.year)
    grants = reader.grant_changes(created_before)
    recipients, memberships = map(
        reader.changes, ("beneficiario", "beneficiario_asociacion")
    )
    addresses, cantons = map(reader.changes, ("direccion", "canton_provincia"))
    catalogue = reader.changes("catalogo_cultivos")

    def sync_dates_and_persons() -> list[WriteResult | MergeResult]:
        grants_df = grants.rows if grants.only_added else grants.everything
        histories = materialize(dimensions.grant_histories(grants_df))

        def sync_persons() -> WriteResult | MergeResult:
            seed_recipients = _track_seed_recipients(
                txn, f"{job_name}_seed_recipients", histories, grants
            )
            dim_df = _changed_persons(recipients, memberships, seed_recipients, as_of)
            if txn.has(PERSON_DIM.table) and not refresh:
                dimensions.stage_seed_flag_updates(txn, histories)
            dimensions.apply_seed_flag_updates(txn)
            return (PERSON_DIM.refresh if refresh else PERSON_DIM.extend)(txn, dim_df)

        sync_dates = partial(dimensions.extend_calendar, txn, histories)
        return run_concurrently(spark, sync_persons, sync_dates)

    def sync_locations() -> list[WriteResult | MergeResult]:
        addresses_to_sync = addresses.everything if cantons else addresses.rows
        dim_df = dimensions.build_location_dimension(
            addresses_to_sync, read_cantons(spark, data_dir)
        )
        return [(LOCATION_DIM.refresh if refresh else LOCATION_DIM.extend)(txn, dim_df)]

    def sync_organizations() -> list[WriteResult | MergeResult]:
        dim_df = dimensions.build_organization_dimension(memberships.rows)
        return [
            (ORGANIZATION_DIM.refresh if refresh else ORGANIZATION_DIM.extend)(
                txn, dim_df
            )
        ]

    def sync_crops() -> list[WriteResult | MergeResult]:
        # Always refresh crops, because the catalogue determines which grants are loaded.
        return [CROP_DIM.refresh(txn, read_crop_catalogue(spark, data_dir))]

    changes_by_task = {
        sync_dates_and_persons: (grants, recipients, memberships),
        sync_locations: (addresses, cantons),
        sync_organizations: (memberships,),
        sync_crops: (catalogue,),
    }
    task_results = run_concurrently(
        spark, *(task for task, changes in changes_by_task.items() if any(changes))
    )
    if task_results:
        reader.acknowledge(txn)
    return {
        result.table: result.count for results in task_results for result in results
    }


def _track_seed_recipients(
    txn: Draft, table: str, histories: DataFrame, grants: Changes
) -> Changes:
    """Maintain a table of seed recipient ids so flags can be set without rescanning old grants."""
    seed_recipient_ids = histories.filter("got_seeds").select(PERSON_KEY)
    if grants.only_added:
        result = txn.append(
            table, absent_from(seed_recipient_ids, txn.read(table), PERSON_KEY)
        )
    else:
        result = txn.replace(table, seed_recipient_ids)
    return Changes(txn.read(table), result.rows, only_added=grants.only_added)


def _changed_persons(
    recipients: Changes, memberships: Changes, seed_recipients: Changes, as_of: date
) -> DataFrame:
    """Build affected person rows, or all of them if memberships or flags may have been removed."""
    persons = recipients.everything.withColumnRenamed("id", PERSON_KEY)
    memberships_df = memberships.everything
    seed_flags = seed_recipients.everything.withColumn("got_seeds", lit(True))
    if memberships.only_added and seed_recipients.only_added:
        id_dfs = (
            recipients.rows.select("id"),
            memberships.rows.select(PERSON_KEY),
            seed_recipients.rows,
        )
        changed_ids = materialize(
            union_all(df.toDF(PERSON_KEY) for df in id_dfs).distinct()
        )
        persons = matching(persons, changed_ids, PERSON_KEY)
        memberships_df = prefilter_by_keys(memberships_df, changed_ids, PERSON_KEY)
        seed_flags = prefilter_by_keys(seed_flags, changed_ids, PERSON_KEY)
    return dimensions.build_person_dimension(persons, memberships_df, seed_flags, as_of)


def extend_dimensions(
    txn: Draft, data_dir: str, grants: DataFrame, as_of: date
) -> DataFrame:
    """Add a grant batch's missing dimension rows to an existing star schema and set seed flags.

    Missing rows are detected by key, and only those are looked up in the operational tables.
    Returns the batch's `facts.person_keys`.
    """
    spark = txn.spark
    histories = materialize(dimensions.grant_histories(grants))

    def extend_persons() -> None:
        dimensions.stage_seed_flag_updates(txn, histories)
        existing_ids = txn.read(PERSON_DIM.table).select(
            col("persona_id").alias(PERSON_KEY)
        )
        new_persons = materialize(
            absent_from(
                histories.select(PERSON_KEY, "got_seeds"), existing_ids, PERSON_KEY
            )
        )
        if new_persons.isEmpty():
            return
        recipients = matching(
            store.read_recipients(spark, data_dir), new_persons, PERSON_KEY
        )
        memberships = prefilter_by_keys(
            read_table(spark, data_dir, "beneficiario_asociacion"),
            new_persons,
            PERSON_KEY,
        )
        dim_df = dimensions.build_person_dimension(
            recipients, memberships, new_persons, as_of
        )
        PERSON_DIM.extend(txn, materialize(dim_df))

    def resolve_person_keys() -> DataFrame:
        facts.cache_person_keys(txn, grants)
        return facts.person_keys(txn, grants)

    run_concurrently(
        spark,
        extend_persons,
        partial(dimensions.extend_calendar, txn, histories),
        partial(CROP_DIM.refresh, txn, read_crop_catalogue(spark, data_dir)),
    )
    person_keys = resolve_person_keys()
    unresolved_ids = person_keys.filter(
        isnull("ubicacion_key") | isnull("organizacion_key")
    ).select(PERSON_KEY)
    unresolved_in_batch = materialize(
        matching(unresolved_ids, histories, PERSON_KEY).toDF("persona_id")
    )
    if unresolved_in_batch.isEmpty() or not _add_locations_and_organizations(
        txn, data_dir, unresolved_in_batch
    ):
        return person_keys
    return resolve_person_keys()


def _add_locations_and_organizations(
    txn: Draft, data_dir: str, person_ids: DataFrame
) -> int:
    """Insert the given persons' missing locations and organizations; return the number added."""
    spark = txn.spark
    person_dim_df = txn.read(PERSON_DIM.table).select(
        "persona_id", "direccion_id", "organizacion_nombre"
    )
    persons = materialize(matching(person_dim_df, person_ids, "persona_id"))
    address_ids = persons.selectExpr("direccion_id AS id").dropna()
    addresses = matching(read_table(spark, data_dir, "direccion"), address_ids, "id")
    locations = dimensions.build_location_dimension(
        addresses, read_cantons(spark, data_dir)
    )
    organizations = persons.selectExpr("organizacion_nombre AS asociacion").dropna()
    results = run_concurrently(
        spark,
        lambda: LOCATION_DIM.extend(txn, materialize(locations)),
        lambda: ORGANIZATION_DIM.extend(
            txn, dimensions.build_organization_dimension(organizations)
        ),
    )
    return sum(result.count for result in results)
