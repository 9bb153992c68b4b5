"""Transform grants into rows of the fact table, which is partitioned by delivery year."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, month, quarter, when, year

from fieldgrant.functions.text import first_matching_label, fill_null
from fieldgrant.operators.joins import (
    absent_from,
    skew_join,
    skew_join_all,
    prefilter_by_keys,
    filter_to_batch_range,
)
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.operators.sizing import fits_broadcast
from fieldgrant.plans.star import dimensions
from fieldgrant.plans.star.dimensions import (
    CROP_DIM,
    DATE_DIM,
    ORGANIZATION_DIM,
    PERSON_DIM,
    LOCATION_DIM,
)
from fieldgrant.plans.star.vocabulary import crop_category
from fieldgrant.programs import FERTILIZER, Program
from fieldgrant.sources import store
from fieldgrant.sources.warehouse import Draft, Snapshot, WriteResult
from fieldgrant.workspace import materialize

FACTS = "fact_beneficio"
PARTITION_COLUMNS = ("anio",)
LOADED = "loaded"
NO_DATE = "no_date"

# Cached `person_keys` for all persons, valid until one of the underlying dimensions changes.
PERSON_KEY_CACHE = "persona_claves"

DIMENSION_KEYS = ("persona_key", "ubicacion_key", "organizacion_key", "cultivo_key")

# Maps source grant columns to their names in the fact and reject tables.
GRANT_COLUMNS = {
    "id": "beneficio_id",
    "beneficiario_id": "beneficiario_id",
    "program": "tipo_beneficio",
    "codigo_cultivo": "codigo_cultivo",
    "hectareas_beneficiadas": "hectarias_sembradas",
    "monto": "valor_monetario",
    "fecha_entrega": "fecha_beneficio",
}


def crop_keys(tables: Snapshot, catalogued_only: bool = True) -> DataFrame:
    """Return a lookup from `codigo_cultivo` to `cultivo_key` and `categoria_beneficio`."""
    category = crop_category(col("codigo_cultivo")).alias("categoria_beneficio")
    crops = tables.read(CROP_DIM.table)
    eligible_crops = crops.filter("in_catalog") if catalogued_only else crops
    return eligible_crops.select("codigo_cultivo", "cultivo_key", category)


def person_keys(tables: Snapshot, grants: DataFrame) -> DataFrame:
    """Return a lookup from `beneficiario_id` to the person, location and organization keys.

    The lookup covers at least the recipients of `grants`. Resolving all three keys per person
    means the much larger grants table needs only one large join.
    """
    persons = tables.read(PERSON_DIM.table)
    filtered_persons = _prefilter_persons(persons, grants)
    if filtered_persons is persons and _is_key_cache_valid(tables):
        return tables.read(PERSON_KEY_CACHE)
    return materialize(_with_dimension_keys(tables, filtered_persons))


def cache_person_keys(txn: Draft, grants: DataFrame) -> None:
    """Cache `person_keys` for later batches if the dimension cannot be broadcast or prefiltered."""
    persons = txn.read(PERSON_DIM.table)
    if _is_key_cache_valid(txn) or fits_broadcast(persons):
        return
    if _prefilter_persons(persons, grants) is persons:
        txn.replace(PERSON_KEY_CACHE, _with_dimension_keys(txn, persons))
        txn.set_note(
            PERSON_KEY_CACHE,
            dimension_digest(txn, PERSON_DIM, LOCATION_DIM, ORGANIZATION_DIM),
        )


def dimension_digest(tables: Snapshot, *dims: dimensions.Dimension) -> str:
    """Return a hash that changes whenever any of the given dimensions is written to."""
    folders = [tables.folders(dimension.table) for dimension in dims]
    return hashlib.sha256(repr(folders).encode()).hexdigest()


def _is_key_cache_valid(tables: Snapshot) -> bool:
    return tables.note(PERSON_KEY_CACHE, None) == dimension_digest(
        tables, PERSON_DIM, LOCATION_DIM, ORGANIZATION_DIM
    )


def _prefilter_persons(persons: DataFrame, grants: DataFrame) -> DataFrame:
    return prefilter_by_keys(
        persons, grants.selectExpr("beneficiario_id AS persona_id"), "persona_id"
    )


def _with_dimension_keys(tables: Snapshot, stored: DataFrame) -> DataFrame:
    persons = stored.select(
        "persona_key",
        *alias_columns(
            beneficiario_id=col("persona_id"),
            ubicacion_id=col("direccion_id"),
            nombre=fill_null("organizacion_nombre", store.NO_ORGANIZATION),
        ),
    )
    locations = tables.read(LOCATION_DIM.table).select("ubicacion_id", "ubicacion_key")
    organizations = tables.read(ORGANIZATION_DIM.table).select(
        "nombre", "organizacion_key"
    )
    lookups = [(organizations, "nombre"), (locations, "ubicacion_id")]
    return skew_join_all(persons, lookups, spread_by="persona_key").drop(
        "ubicacion_id", "nombre"
    )


def requires_shuffle(grants: DataFrame, persons: DataFrame) -> bool:
    """Return whether `resolve_grants` shuffles the grants evenly (neither side is broadcastable)."""
    return not (fits_broadcast(persons) or fits_broadcast(grants))


def resolve_grants(
    grants: DataFrame, persons: DataFrame, crops: DataFrame
) -> DataFrame:
    """Look up dimension keys for grants with a `codigo_cultivo` column and return fact rows.

    The `outcome` column is "loaded", or the first reject reason that applies.
    """
    joined = skew_join_all(
        grants, [(crops, "codigo_cultivo"), (persons, "beneficiario_id")]
    )
    reject_conditions = {
        "unknown_crop": isnull("cultivo_key"),
        NO_DATE: isnull("fecha_entrega"),
        "no_person": isnull("persona_key"),
        "no_place": isnull("ubicacion_key"),
    }
    return joined.select(
        *(col(column).alias(name) for column, name in GRANT_COLUMNS.items()),
        *(key for key in DIMENSION_KEYS if key in joined.columns),
        "categoria_beneficio",
        *alias_columns(
            tiempo_key=dimensions.date_key("fecha_entrega"),
            anio=year("fecha_entrega"),
            mes=month("fecha_entrega"),
            trimestre=quarter("fecha_entrega"),
            outcome=first_matching_label(reject_conditions, LOADED),
        ),
    )


def write_facts(
    txn: Draft,
    resolved: DataFrame,
    fact_table: str,
    reject_table: str,
    keep_rejects: bool = False,
    is_balanced: bool = False,
) -> WriteResult:
    """Append valid rows to `fact_table` and write rejected rows to `reject_table`."""
    schemas = {
        fact_table: resolved.drop("outcome", "codigo_cultivo").schema,
        reject_table: resolved.schema,
    }
    destination = when(col("outcome") == LOADED, fact_table).otherwise(reject_table)
    append_to = list(schemas) if keep_rejects else [fact_table]
    return txn.route(
        resolved,
        destination,
        schemas,
        append_to=append_to,
        partition_by=PARTITION_COLUMNS,
        is_balanced=is_balanced,
    )


def fill_fertilizer_defaults(grants: DataFrame) -> DataFrame:
    """Replace null amounts and areas with 0 for fertilizer grants, as the fact table stores them."""
    is_fertilizer = col("program") == FERTILIZER.tag
    filled_columns = {
        name: coalesce(name, when(is_fertilizer, 0)).cast(grants.schema[name].dataType)
        for name in ("monto", "hectareas_beneficiadas")
    }
    return grants.withColumns(filled_columns)


def rejects_to_grants(rejects: DataFrame) -> DataFrame:
    """Map rejects back to the grant schema so they can be retried without reading the source."""
    return rejects.select(
        *(col(name).alias(column) for column, name in GRANT_COLUMNS.items())
    )


def exclude_existing_grants(
    tables: Snapshot, grants: DataFrame, *table_names: str
) -> DataFrame:
    """Drop grants already in the given fact or reject tables, scanning only the batch's id range."""
    ids = [
        tables.read(t).selectExpr("beneficio_id AS id")
        for t in table_names
        if tables.folders(t)
    ]
    if not ids:
        return grants
    return absent_from(
        grants, filter_to_batch_range(union_all(ids), grants, "id"), "id"
    )


def read_facts_with_attributes(
    tables: Snapshot, program: Program | None, *attributes: str
) -> DataFrame:
    """Read facts, joining only the dimensions needed for the requested attributes.

    Args:
        tables: A warehouse snapshot containing the star schema.
        program: The program to filter by, or None for all programs.
        attributes: SQL select expressions on a dimension, such as "dim_tiempo.semana AS week".
    """
    facts = tables.read(FACTS)
    if program:
        facts = facts.filter(col("tipo_beneficio") == program.tag)
    return with_attributes(tables, facts, *attributes)


def with_attributes(tables: Snapshot, facts: DataFrame, *attributes: str) -> DataFrame:
    """Join dimension attributes to any rows with dimension keys; see `read_facts_with_attributes`.

    Multiple large dimensions are first joined to the distinct combinations of their keys (about
    one per person), so the facts are shuffled once rather than once per dimension.
    """
    join_keys = {
        DATE_DIM.table: "tiempo_key",
        CROP_DIM.table: "cultivo_key",
        ORGANIZATION_DIM.table: "organizacion_key",
        LOCATION_DIM.table: "ubicacion_key",
        PERSON_DIM.table: "persona_key",
    }

    def read_dimension(table: str) -> DataFrame:
        return (
            dimensions.read_current_persons(tables)
            if table == PERSON_DIM.table
            else tables.read(table)
        )

    lookups = [
        (read_dimension(table).alias(table).selectExpr(key, *select_exprs), key)
        for table, key in join_keys.items()
        if (
            select_exprs := [
                expr for expr in attributes if expr.startswith(f"{table}.")
            ]
        )
    ]
    large_dims = {
        key: table for table, key in reversed(lookups) if not fits_broadcast(table)
    }
    if len(large_dims) > 1 and not fits_broadcast(facts):
        distinct_keys = materialize(facts.select(*large_dims).distinct())
        joined = skew_join_all(
            distinct_keys,
            [(t, key) for key, t in large_dims.items()],
            "inner",
            [*large_dims],
        )
        facts = skew_join(
            facts, joined, [*large_dims], "inner", spread_by="beneficio_id"
        )
        lookups = [(table, key) for table, key in lookups if key not in large_dims]
    return skew_join_all(facts, lookups, "inner", spread_by="beneficio_id")
