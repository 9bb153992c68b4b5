"""Propagate corrections in source grants to the facts loaded from them.

Regular loads never update facts, so published figures cannot change silently. A restatement
applies the corrections explicitly and records each fact's previous values in an audit journal.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    equal_null,
    lit,
    struct,
    when,
)

from fieldgrant.functions.text import as_code
from fieldgrant.operators.joins import anti_join
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.facts import FACTS, GRANT_COLUMNS
from fieldgrant.plans.star.loader import (
    ALL_PROGRAMS_ROUTE,
    FERTILIZER_ROUTE,
    SEED_ROUTE,
)
from fieldgrant.plans.star.person_summary import SUMMARY, update_person_summary
from fieldgrant.plans.star.sync import sync_dimensions
from fieldgrant.programs import REPORTING_DATE
from fieldgrant.sources.changes import forget_bookmarks
from fieldgrant.sources.keyed import find_folders_with_keys
from fieldgrant.sources.store import read_grants
from fieldgrant.sources.warehouse import Draft, Snapshot, Warehouse, conform_to_schema
from fieldgrant.workspace import materialize

log = logging.getLogger(__name__)

JOURNAL = "fact_restatements"
RESTATED = "restated"
REMOVED = "removed"

_VALUES_TYPE = """struct<
    beneficio_id bigint, beneficiario_id bigint, tipo_beneficio string, codigo_cultivo string,
    hectarias_sembradas decimal(10,2), valor_monetario decimal(12,2), fecha_beneficio date>"""
JOURNAL_SCHEMA = f"""
    beneficio_id bigint, restatement int, outcome string, was {_VALUES_TYPE}, now {_VALUES_TYPE}"""

PERSON_KEYS = ("persona_key", "ubicacion_key", "organizacion_key")


def star_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Reconcile facts with grants that were updated or deleted after they were loaded.

    A restated fact takes its grant's current values, regardless of program. It keeps its
    `load_run`, and its location and organization unless the recipient changed. A fact is deleted
    if its grant was deleted or no longer resolves; in the latter case the next load treats the
    grant as new. Facts, dimensions, the person summary and the journal are committed atomically.
    Nothing is written if no facts are stale or the star schema does not exist.

    Returns the journal, with one row per fact and `restatement` (numbered from 1): the `changed`
    columns, the old and new program and amount, and the `outcome` ("restated", "removed", or the
    reject reason).
    """
    with Warehouse(spark, warehouse_dir).step() as txn:
        if txn.folders(FACTS):
            restate_facts(txn, data_dir, as_of)
    journal = txn.read_or_empty(JOURNAL, spark.createDataFrame([], JOURNAL_SCHEMA))
    old, new = col("was"), col("now")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in GRANT_COLUMNS.values()
    )
    return journal.select(
        "beneficio_id",
        "restatement",
        "outcome",
        *alias_columns(
            changed=when(new.isNotNull(), concat_ws(", ", *changed_columns)),
            old_program=old["tipo_beneficio"],
            new_program=new["tipo_beneficio"],
            old_amount=old["valor_monetario"],
            new_amount=new["valor_monetario"],
        ),
    )


def find_stale_facts(tables: Snapshot, data_dir: str) -> DataFrame:
    """Return facts that differ from their source grant, with old (`was`) and new (`now`) values.

    `now` is null if the grant was deleted. Joins all facts to all grants once, on their unique id.
    """
    fact_rows = facts.read_facts_with_attributes(
        tables, None, "dim_cultivo.codigo_cultivo"
    )
    stored = fact_rows.withColumn("codigo_cultivo", as_code("codigo_cultivo")).select(
        "beneficio_id",
        "load_run",
        *PERSON_KEYS,
        struct(*GRANT_COLUMNS.values()).alias("was"),
    )
    new_values = struct(
        *(col(column).alias(name) for column, name in GRANT_COLUMNS.items())
    )
    grants = ALL_PROGRAMS_ROUTE.own(read_grants(tables.spark, data_dir))
    current = grants.select(*alias_columns(beneficio_id=col("id"), now=new_values))
    return stored.join(current, "beneficio_id", "left").filter(
        ~equal_null("was", "now")
    )


def restate_facts(txn: Draft, data_dir: str, as_of: date = REPORTING_DATE) -> int:
    """Restate or delete stale facts and return their count. Only affected folders are rewritten."""
    stale_facts = materialize(find_stale_facts(txn, data_dir))
    if stale_facts.isEmpty():
        return 0
    sync_dimensions(txn, data_dir, True, None, as_of)
    resolved = materialize(_resolve_corrected_grants(txn, stale_facts))
    _exchange(txn, stale_facts.select("beneficio_id"), resolved.filter(_is_loaded()))

    restatement_number = txn.note(JOURNAL, 0) + 1
    outcome = when(_is_loaded(), RESTATED).otherwise(coalesce("outcome", lit(REMOVED)))
    with_outcome = stale_facts.join(
        resolved.select("beneficio_id", "outcome"), "beneficio_id", "left"
    )
    entries = with_outcome.withColumns(
        {"restatement": lit(restatement_number), "outcome": outcome}
    )
    unresolved_count = count_if(~col("outcome").isin(RESTATED, REMOVED))
    txn.create(JOURNAL, JOURNAL_SCHEMA)
    write_result = txn.append(JOURNAL, entries, {"unresolved": unresolved_count})
    txn.set_note(JOURNAL, restatement_number)
    if write_result.metrics["unresolved"]:
        # Bookmarks may have advanced past these grants while they were still in the fact table.
        for route in (SEED_ROUTE, FERTILIZER_ROUTE, ALL_PROGRAMS_ROUTE):
            forget_bookmarks(txn, route.name)
    if txn.has(SUMMARY.table):
        update_person_summary(txn, data_dir, as_of=as_of)
    log.info(
        "restatement %d: %d facts, %s",
        restatement_number,
        write_result.count,
        write_result.metrics,
    )
    return write_result.count


def _is_loaded() -> Column:
    return col("outcome") == facts.LOADED


def _resolve_corrected_grants(tables: Snapshot, stale_facts: DataFrame) -> DataFrame:
    """Build fact rows for the corrected grants, each with its `outcome`."""
    is_same_recipient = col("was.beneficiario_id") == col("now.beneficiario_id")
    grant_columns = [
        col("now")[name].alias(column) for column, name in GRANT_COLUMNS.items()
    ]
    same_recipient_grants = stale_facts.filter(is_same_recipient).select(
        *grant_columns, *PERSON_KEYS
    )
    reassigned_grants = stale_facts.filter(~is_same_recipient).select(*grant_columns)
    persons = facts.person_keys(tables, reassigned_grants)
    crops = facts.crop_keys(tables, catalogued_only=False)
    empty_lookup = persons.select("beneficiario_id").limit(0)
    join_inputs = ((same_recipient_grants, empty_lookup), (reassigned_grants, persons))
    resolved = union_all(
        facts.resolve_grants(grants, lookup, crops) for grants, lookup in join_inputs
    )
    return resolved.join(stale_facts.select("beneficio_id", "load_run"), "beneficio_id")


def _exchange(txn: Draft, stale_ids: DataFrame, restated: DataFrame) -> None:
    folders = find_folders_with_keys(txn, FACTS, stale_ids)
    schema = txn.schema(FACTS)
    # Unchanged facts are already partitioned by year, so they are copied without a shuffle.
    unchanged = anti_join(txn.read_folders(FACTS, folders), stale_ids, "beneficio_id")
    rows = unchanged.unionByName(
        conform_to_schema(restated, schema).hint("rebalance", *facts.PARTITION_COLUMNS)
    )
    txn.route(
        rows,
        lit(FACTS),
        {FACTS: schema},
        append_to=[FACTS],
        partition_by=facts.PARTITION_COLUMNS,
        in_place_of=set(folders),
        is_balanced=True,
    )
