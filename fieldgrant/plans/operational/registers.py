"""Registry tables referenced by grants: addresses, recipients, associations, memberships and crops.

Registries are append-only. A batch's missing rows are found with a single join and appended.
Existing rows and their ids never change, so reloading a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, xxhash64

from fieldgrant.functions.numbers import sum_or_zero
from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.operators.joins import absent_from, skew_join, prefilter_with_bloom
from fieldgrant.operators.keys import assign_ids
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.operators.sizing import fits_broadcast
from fieldgrant.plans.operational.intake import (
    address_struct,
    prepare_deliveries_lenient,
)
from fieldgrant.sources.deliveries import is_pending, read_deliveries
from fieldgrant.sources.schemas import SCHEMAS
from fieldgrant.sources.tables import available_tables
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse, WriteResult
from fieldgrant.workspace import materialize, run_concurrently

ADDRESS_KEYS = "direccion_claves"
NAME_REGISTRY_SCHEMA = "id bigint, nombre string"
PERSON_COLUMNS = ("nombres_completos", "telefono", "genero", "fecha_nacimiento")


def _resolve_ids(
    incoming: DataFrame, stored: DataFrame, join_keys: list[str], max_id: int
) -> DataFrame:
    """Look up each incoming key's `stored_id` and use it as `id`, assigning a new id if unmatched.

    If `stored` has duplicate keys, the oldest row (lowest id) is used.
    """
    existing_ids = stored.groupBy(join_keys).agg(F.min("id").alias("stored_id"))
    joined = incoming.join(existing_ids, join_keys, "left").withColumn(
        "id", col("stored_id")
    )
    return materialize(assign_ids(joined, "id", join_keys, max_id))


def address_keys(draft: Draft) -> DataFrame:
    """Return the `id`, normalized `address` and `address_hash` of every stored address.

    These are maintained in a separate lookup table so each address is trimmed and parsed only once.
    The hash is needed because Parquet cannot push down a filter on a whole struct.
    """
    address = address_struct("recinto_comuna_sector", "coordenada_x", "coordenada_y")
    parsed = _with_address_hash(
        draft.read("direccion").select("id", address.alias("address"))
    )
    if (
        not draft.has(ADDRESS_KEYS)
        or draft.schema(ADDRESS_KEYS).names != parsed.columns
    ):
        draft.replace(ADDRESS_KEYS, parsed)
    elif draft.highest_id("direccion") > (watermark := draft.note(ADDRESS_KEYS, 0)):
        draft.append(ADDRESS_KEYS, parsed.filter(col("id") > watermark))
    draft.set_note(ADDRESS_KEYS, draft.highest_id("direccion"))
    return draft.read(ADDRESS_KEYS)


def _with_address_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("address_hash", xxhash64("address"))


def resolve_addresses(draft: Draft, deliveries: DataFrame) -> DataFrame:
    """Return each distinct `address` with `stored_id`, `id`, delivery `count` and first delivery id."""
    join_keys = ["address_hash", "address"]
    hashed = _with_address_hash(deliveries)
    incoming = hashed.groupBy(join_keys).agg(
        *alias_columns(count=count("*"), source_id=F.min("id"))
    )
    stored = prefilter_with_bloom(address_keys(draft), hashed, "address_hash")
    return _resolve_ids(incoming, stored, join_keys, draft.highest_id("direccion"))


def resolve_recipients(draft: Draft, deliveries: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate by `cedula`, keeping the first delivery's values, and add `stored_id` and `id`."""
    incoming = deliveries.select(
        "cedula", "precedence", col("id").alias("source_id"), *PERSON_COLUMNS, *carried
    )
    deduplicated = deduplicate_by_key(
        incoming, "cedula", order=["precedence", "source_id"]
    )
    stored = prefilter_with_bloom(draft.read("beneficiario"), incoming, "cedula")
    return _resolve_ids(
        deduplicated, stored, ["cedula"], draft.highest_id("beneficiario")
    )


def index_registries(draft: Draft) -> None:
    """Compact large imported registries once so that key lookups benefit from data skipping.

    The rewrite is worthwhile when many small batches follow, as in streaming.
    """
    for table in ("beneficiario", "beneficiario_asociacion"):
        if draft.is_adopted(table) and not fits_broadcast(draft.read(table)):
            draft.compact(table)


def filter_new_entities(resolved: DataFrame) -> DataFrame:
    """Return the resolved addresses or recipients that are not yet in the registry."""
    return resolved.filter(isnull("stored_id"))


def add_addresses(draft: Draft, addresses: DataFrame) -> WriteResult:
    """Append the resolved addresses that are not yet stored."""
    result, _ = run_concurrently(
        draft.spark,
        lambda: draft.append(
            "direccion", filter_new_entities(addresses).select("id", "address.*")
        ),
        lambda: draft.append(ADDRESS_KEYS, filter_new_entities(addresses)),
    )
    draft.set_note(ADDRESS_KEYS, draft.highest_id("direccion"))
    return result


def add_recipients(
    draft: Draft, recipients: DataFrame, addresses: DataFrame
) -> WriteResult:
    """Append new resolved recipients, each linked to the `address` of their first delivery."""
    return draft.append(
        "beneficiario", with_address_id(filter_new_entities(recipients), addresses)
    )


def with_address_id(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `direccion_id` by joining to the resolved addresses on `address`."""
    return skew_join(
        rows, addresses.select("address", col("id").alias("direccion_id")), "address"
    )


def with_recipient_id(
    rows: DataFrame, recipients: DataFrame, spread_by: str = "id"
) -> DataFrame:
    """Add `beneficiario_id` by joining to the resolved recipients on `cedula`."""
    recipient_ids = recipients.select("cedula", col("id").alias("beneficiario_id"))
    return skew_join(rows, recipient_ids, "cedula", spread_by=spread_by)


def count_membership_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per `cedula` and non-null `asociacion`."""
    return (
        deliveries.filter(isnotnull("asociacion"))
        .groupBy("cedula", "asociacion")
        .count()
    )


def _add_names(
    draft: Draft, table: str, incoming: DataFrame, names_in_use: DataFrame
) -> WriteResult:
    """Append new names. A registry that does not exist yet is backfilled from `names_in_use`."""
    names = incoming if draft.has(table) else incoming.union(names_in_use)
    draft.create(table, NAME_REGISTRY_SCHEMA)
    new_names = absent_from(
        names.toDF("nombre").dropna().distinct(), draft.read(table), "nombre"
    )
    return draft.append(
        table, assign_ids(new_names, "id", "nombre", draft.highest_id(table))
    )


def association_names(snapshot: Snapshot) -> DataFrame:
    """Return the distinct stored `asociacion` names."""
    if snapshot.has("asociacion"):
        return snapshot.read("asociacion").selectExpr("nombre AS asociacion")
    return snapshot.read("beneficiario_asociacion").select("asociacion").distinct()


def add_associations(draft: Draft, deliveries: DataFrame) -> WriteResult:
    """Append new associations from the deliveries. Spelling variants are treated as distinct."""
    names_in_use = draft.read("beneficiario_asociacion").select("asociacion")
    return _add_names(
        draft, "asociacion", deliveries.select("asociacion"), names_in_use
    )


def add_crops(draft: Draft, deliveries: DataFrame) -> WriteResult:
    """Append new crops from the deliveries."""
    names_in_use = draft.read("beneficio").select("tipo_cultivo")
    return _add_names(
        draft, "tipo_cultivo", deliveries.select("tipo_cultivo"), names_in_use
    )


def add_memberships(draft: Draft, members: DataFrame) -> WriteResult:
    """Append the (`beneficiario_id`, `asociacion`) pairs that are not yet stored."""
    join_keys = ["beneficiario_id", "asociacion"]
    incoming = members.select(*join_keys).dropna().distinct()
    stored = draft.read("beneficiario_asociacion")
    if not fits_broadcast(stored):
        # The pairs come from a join, so their size is unknown until they are materialized.
        incoming = materialize(incoming)
    new_memberships = incoming.join(
        prefilter_with_bloom(stored, incoming, join_keys), join_keys, "left_anti"
    )
    return draft.append("beneficiario_asociacion", new_memberships)


def _pending_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_deliveries_lenient(
        read_deliveries(spark, data_dir).filter(is_pending())
    )


def _open_registries(draft: Draft, data_dir: str, *required_tables: str) -> None:
    """Import the required tables and any available tables related to them by foreign key."""
    related_tables = {
        "beneficio",
        "beneficiario",
        "beneficiario_asociacion",
        "direccion",
    }
    draft.adopt(
        data_dir,
        *required_tables,
        *related_tables.intersection(available_tables(draft.spark, data_dir)),
    )
    draft.create("direccion", SCHEMAS["direccion"])


def _register_recipients(draft: Draft, deliveries: DataFrame) -> DataFrame:
    """Resolve the deliveries' recipients and insert the new ones with their addresses."""
    recipients = resolve_recipients(draft, deliveries, "source", "address")
    addresses = resolve_addresses(draft, filter_new_entities(recipients))
    add_addresses(draft, addresses)
    add_recipients(draft, recipients, addresses)
    return recipients


def recipient_register_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new recipients from all four programs' pending rows into the recipient registry.

    The first write wins: existing recipients are never updated, and a new recipient takes all
    values from their first delivery, including the address, which is looked up or created.
    Returns one row per cedula with its source table and source row id.
    """
    with Warehouse(spark, warehouse_dir).update() as txn:
        _open_registries(txn, data_dir, "beneficiario")
        stored = txn.read("beneficiario")
        new_recipients = filter_new_entities(
            _register_recipients(txn, _pending_deliveries(spark, data_dir))
        )

    lineage_columns = {"source": lit("beneficiario"), "source_id": col("id")}
    existing_recipients = deduplicate_by_key(
        stored.select("id", "cedula", *PERSON_COLUMNS), "cedula"
    )
    return union_all(
        [existing_recipients.withColumns(lineage_columns), new_recipients]
    ).select(
        "cedula",
        col("id").alias("recipient_id"),
        "source",
        "source_id",
        *PERSON_COLUMNS,
    )


def address_register_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up or create the address of every pending delivery.

    Returns one row per distinct address with its delivery count, its `stored_id` before the run
    (null if new) and its current `direccion_id`.
    """
    with Warehouse(spark, warehouse_dir).update() as txn:
        _open_registries(txn, data_dir, "direccion")
        addresses = resolve_addresses(txn, _pending_deliveries(spark, data_dir))
        add_addresses(txn, addresses)
    return addresses.selectExpr(
        "address.canton",
        "address.parroquia",
        "address.recinto_comuna_sector AS hamlet",
        "address.coordenada_x AS x",
        "address.coordenada_y AS y",
        "count AS staged_rows",
        "stored_id",
        "id AS direccion_id",
    )


def association_membership_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new associations and deduplicated memberships from pending deliveries.

    Missing recipients are inserted too, to prevent orphaned memberships. Returns every stored or
    staged (cedula, association) pair, with flags for new memberships and new associations.
    """
    deliveries = _pending_deliveries(spark, data_dir)
    staged = count_membership_deliveries(deliveries)
    with Warehouse(spark, warehouse_dir).update() as txn:
        _open_registries(txn, data_dir, "beneficiario", "beneficiario_asociacion")
        recipients = txn.read("beneficiario")
        memberships = txn.read("beneficiario_asociacion")

        def insert_recipients_and_memberships() -> WriteResult:
            resolved = _register_recipients(txn, deliveries)
            return add_memberships(
                txn, with_recipient_id(staged, resolved, spread_by="asociacion")
            )

        run_concurrently(
            spark,
            lambda: add_associations(txn, deliveries),
            insert_recipients_and_memberships,
        )

    cedula_lookup = recipients.select(col("id").alias("beneficiario_id"), "cedula")
    stored = skew_join(
        memberships, cedula_lookup, "beneficiario_id", "inner", spread_by="asociacion"
    )
    names_in_use = memberships.select(
        "asociacion", lit(True).alias("in_use")
    ).distinct()
    staged_flagged = skew_join(staged, names_in_use, "asociacion", spread_by="cedula")
    is_new = count("beneficiario_id") == 0
    aggregations = alias_columns(
        staged_rows=sum_or_zero("count"),
        is_new_membership=is_new,
        is_new_association=is_new & (count("in_use") == 0),
    )
    return (
        union_all([staged_flagged, stored])
        .groupBy("cedula", "asociacion")
        .agg(*aggregations)
    )
