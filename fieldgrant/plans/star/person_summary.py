"""Incrementally maintain a summary table with one row per seed recipient.

A separate table stores each person's aggregation state: counts, sums, and sets of years and crops.
States are mergeable, so historical grants are only reread for persons with an updated or
deleted grant.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    flatten,
    isnotnull,
    size,
    sort_array,
    upper,
    when,
    year,
)

from fieldgrant.functions.numbers import safe_divide, total
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.joins import skew_join, matching, prefilter_by_keys
from fieldgrant.operators.merge import MergePolicy
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.operators.sizing import fits_broadcast
from fieldgrant.plans.star.dimensions import person_attributes
from fieldgrant.programs import REPORTING_DATE, SEEDS, UNSPECIFIED
from fieldgrant.sources import store
from fieldgrant.sources.changes import ChangeReader, Changes
from fieldgrant.sources.keyed import KeyedTable
from fieldgrant.sources.lookups import read_cantons
from fieldgrant.sources.warehouse import Draft, Warehouse
from fieldgrant.workspace import materialize

PERSON_KEY = "beneficiario_id"

STATES = KeyedTable("persona_estado", PERSON_KEY)
SUMMARY = KeyedTable("persona_resumen", "persona_id")

# Change detection columns: grant columns affect the state, recipient columns affect the summary.
GRANT_COLUMNS = (PERSON_KEY, "program", "tipo_cultivo", "fecha_entrega", "monto")
RECIPIENT_COLUMNS = (
    "id",
    "cedula",
    "nombres_completos",
    "genero",
    "fecha_nacimiento",
    "direccion_id",
    "hectarias_totales",
)


def person_summary_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Update and return `persona_resumen`, which has one row per seed recipient.

    Each row has the canton, province and aggregates of the person's dated grants in all programs:
    count, distinct years, total and mean amount, latest date, and crops. The stored table also
    has the person's name, attributes, zone and region.
    """
    with Warehouse(spark, warehouse_dir).step() as txn:
        update_person_summary(txn, data_dir, as_of=as_of)
    summary = txn.read(SUMMARY.table)
    return summary.select("persona_id", "cedula", "canton", "provincia", *_measures())


def update_person_summary(
    txn: Draft,
    data_dir: str,
    created_before: date | None = None,
    as_of: date = REPORTING_DATE,
) -> int:
    """Recompute rows for persons whose grants, record or address changed, and return the count.

    Files overwritten outside a warehouse have no change history. In that case, or if the canton
    lookup has changed, the whole summary is rebuilt from the states. The states themselves are
    only rebuilt if the overwritten files contained grants.
    """
    reader = ChangeReader(txn, SUMMARY.table, data_dir, as_of.year)
    grants = reader.grant_changes(created_before)
    recipients = reader.changes("beneficiario")
    addresses = reader.changes("direccion")
    cantons = reader.changes("canton_provincia")
    if not (grants or recipients or addresses or cantons):
        return 0
    reader.acknowledge(txn)
    grant_recipient_ids = _update_states(txn, grants)

    def build_summary(
        persons: DataFrame, address_rows: DataFrame, states: DataFrame
    ) -> DataFrame:
        seed_recipients = store.with_canton(persons, address_rows).join(
            states.filter("got_seeds"), PERSON_KEY
        )
        return store.with_geography(
            seed_recipients, read_cantons(txn.spark, data_dir), PERSON_KEY
        ).select(
            col(PERSON_KEY).alias(SUMMARY.key),
            "cedula",
            "nombres_completos",
            "canton",
            "provincia",
            "zona",
            "region",
            *alias_columns(**person_attributes(as_of), **_measures()),
        )

    persons, states = recipients.everything.withColumnRenamed(
        "id", PERSON_KEY
    ), txn.read(STATES.table)
    sources = (grants, recipients, addresses)
    if cantons or not all(source.is_traced for source in sources):
        persons = matching(persons, states.filter("got_seeds"), PERSON_KEY)
        return txn.replace(
            SUMMARY.table, build_summary(persons, addresses.everything, states)
        ).count

    ids = [
        grant_recipient_ids,
        recipients.differing(*RECIPIENT_COLUMNS).select(col("id").alias(PERSON_KEY)),
    ]
    if addresses:
        address_ids = materialize(
            addresses.differing("id", "canton").selectExpr("id AS direccion_id")
        )
        residents = prefilter_by_keys(persons, address_ids, "direccion_id").select(
            PERSON_KEY, "direccion_id"
        )
        ids.append(
            skew_join(
                residents, address_ids, "direccion_id", "left_semi", PERSON_KEY
            ).select(PERSON_KEY)
        )
    affected_ids = materialize(union_all(ids).distinct())
    persons = materialize(matching(persons, affected_ids, PERSON_KEY))
    updates = build_summary(
        persons, addresses.everything, STATES.rows_for(txn, affected_ids)
    )
    if all(source.only_added for source in sources) and not fits_broadcast(persons):
        return SUMMARY.overwrite(txn, updates)
    merge_result = SUMMARY.merge(
        txn, updates, dict.fromkeys(updates.columns, MergePolicy.OVERWRITE)
    )
    count = merge_result.inserted + merge_result.updated
    if not all(source.only_added for source in sources):
        count += SUMMARY.prune(txn, affected_ids.toDF(SUMMARY.key), merge_result)
    return count


def _update_states(txn: Draft, changes: Changes) -> DataFrame:
    """Apply grant changes to the aggregation states and return the affected person ids."""
    if not changes.is_traced:
        return txn.replace(
            STATES.table, compute_states(changes.everything)
        ).rows.select(PERSON_KEY)
    if not changes:
        return changes.rows.select(PERSON_KEY)
    if not changes.only_added:
        return _recompute_states(txn, changes)
    partial_states = materialize(compute_states(changes.rows))
    states = merge_states(
        partial_states.unionByName(STATES.rows_for(txn, partial_states))
    )
    if fits_broadcast(partial_states):
        STATES.merge(txn, states, dict.fromkeys(states.columns, MergePolicy.OVERWRITE))
    else:
        STATES.overwrite(txn, states)
    return partial_states.select(PERSON_KEY)


def _recompute_states(txn: Draft, changes: Changes) -> DataFrame:
    """Rebuild the affected states, since a grant cannot be retracted from a set or max aggregate."""
    affected_ids = materialize(
        changes.differing(*GRANT_COLUMNS).select(PERSON_KEY).distinct()
    )
    if not affected_ids.isEmpty():
        states = compute_states(
            skew_join(changes.everything, affected_ids, PERSON_KEY, "left_semi")
        )
        merge_result = STATES.merge(
            txn, states, dict.fromkeys(states.columns, MergePolicy.OVERWRITE)
        )
        STATES.prune(txn, affected_ids, merge_result)
    return affected_ids


def compute_states(grants: DataFrame) -> DataFrame:
    """Aggregate grants into one state per person. Measures only include dated grants."""
    is_dated = isnotnull("fecha_entrega")
    amount = when(is_dated, col("monto"))
    crop = when(is_dated, fill_null(upper("tipo_cultivo"), UNSPECIFIED))
    return grants.groupBy(PERSON_KEY).agg(
        *alias_columns(
            got_seeds=bool_or(col("program") == SEEDS.tag),
            grants=F.count("fecha_entrega"),
            priced_grants=F.count(amount),
            amount=total(amount),
            last_date=F.max("fecha_entrega"),
            year_set=sort_array(collect_set(year("fecha_entrega"))),
            crop_set=sort_array(collect_set(crop)),
        )
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one per person. The inputs must cover disjoint sets of grants."""

    def union_sets(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(column))))

    return states.groupBy(PERSON_KEY).agg(
        *alias_columns(
            got_seeds=bool_or("got_seeds"),
            grants=F.sum("grants"),
            priced_grants=F.sum("priced_grants"),
            amount=total("amount"),
            last_date=F.max("last_date"),
            year_set=union_sets("year_set"),
            crop_set=union_sets("crop_set"),
        )
    )


def _measures() -> dict[str, Column]:
    return {
        "grants": col("grants"),
        "years": size("year_set").cast("bigint"),
        "amount": col("amount"),
        "mean_amount": safe_divide(col("amount"), col("priced_grants")),
        "last_date": col("last_date"),
        "crops": when(col("grants") > 0, array_join("crop_set", ", ")),
    }
