"""Benefit inserts, and the combined load that upserts entities and then inserts their benefits."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fieldgrant.functions.text import as_code, first_matching_label, trimmed
from fieldgrant.operators.dedupe import deduplicate_by_key
from fieldgrant.operators.joins import (
    absent_from,
    skew_join,
    prefilter_by_keys,
    prefilter_with_bloom,
)
from fieldgrant.operators.merge import INSERTED
from fieldgrant.operators.reshape import explode_named_rows, alias_columns, union_all
from fieldgrant.plans.operational import loader, registers
from fieldgrant.plans.operational.intake import OK, address_struct
from fieldgrant.plans.transform.entities import place_key
from fieldgrant.plans.transform.jobs import judge_fertilizer, judge_seeds
from fieldgrant.plans.upsert.batches import PERSON_FIELDS, clean_batch, with_person_key
from fieldgrant.plans.upsert.entities import (
    upsert_organizations,
    upsert_persons,
    upsert_places,
)
from fieldgrant.plans.upsert.matching import clean_addresses
from fieldgrant.programs import FERTILIZER, REPORTING_DATE, SEEDS, Program, program_tag
from fieldgrant.sources.deliveries import to_common_schema, is_pending
from fieldgrant.sources.keyed import MergeResult
from fieldgrant.sources.ledger import LEDGER, LEDGER_SCHEMA, fingerprint
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Warehouse, WriteResult
from fieldgrant.workspace import materialize, run_concurrently, temporary_steps

log = logging.getLogger(__name__)

INVALID = "invalid"
NO_PERSON = "no_person"
NO_DATE = "no_date"
EXISTS = "exists"
OUTCOMES = (NO_PERSON, NO_DATE, EXISTS, "repeat", INSERTED)

FAILURE_MESSAGES = {
    NO_PERSON: "required name is missing",
    NO_DATE: "required date is missing",
}

# Link tables: person to program, and delivery to person, location and organization.
ENROLLMENTS = "beneficiario_programa"
DELIVERY_LINKS = "delivery_links"

ACTION_COUNTS_SCHEMA = "program string, entity string, action string, row_count bigint"


def seed_benefits(seeds: DataFrame) -> DataFrame:
    """Convert seed rows to deliveries, using the pickup date if known and `inversion` as the amount."""
    detail = col(SEEDS.detail_table)
    delivery_date = coalesce(detail["fecha_retiro"], "fecha_entrega")
    benefit_columns = {"fecha_entrega": delivery_date, "monto": detail["inversion"]}
    return to_common_schema(seeds, SEEDS).withColumns(benefit_columns)


def standard_seed_benefits(valid: DataFrame) -> DataFrame:
    """Apply `seed_benefits` to `judge_seeds` output, using the corrected id and standardized crop."""
    standardized_columns = {
        "cedula": col("cedula_corregida"),
        "cultivo": col("tipo_cultivo"),
    }
    return seed_benefits(valid.withColumns(standardized_columns))


def classify_seed_benefits(rows: DataFrame, grants: DataFrame) -> DataFrame:
    """Add `outcome` to seed deliveries with a `beneficiario_id`, allowing one grant per person and day.

    The outcome is `exists` if that grant is already stored, or `repeat` if an earlier row in the
    batch would insert it.
    """
    join_keys = ["beneficiario_id", "fecha_entrega"]
    existing = grants.filter(program_tag() == SEEDS.tag).select(
        *join_keys, lit(True).alias("is_stored")
    )
    grouped = union_all(
        [rows.select(*join_keys, "id"), prefilter_with_bloom(existing, rows, join_keys)]
    ).groupBy(*join_keys)
    key_summary = grouped.agg(
        F.min("id").alias("first_id"), F.max("is_stored").alias("is_stored")
    )
    skip_conditions = {
        NO_PERSON: isnull("beneficiario_id"),
        NO_DATE: isnull("fecha_entrega"),
        EXISTS: col("is_stored"),
        "repeat": col("id") > col("first_id"),
    }
    joined = skew_join(rows, key_summary.filter(isnotnull("first_id")), join_keys)
    return joined.select(
        *rows.columns, first_matching_label(skip_conditions, INSERTED).alias("outcome")
    )


def _assign_grant_ids(draft: Draft, classified: DataFrame) -> DataFrame:
    """Add `tipo_cultivo`, and assign a new `beneficio_id` to each row to be inserted."""
    with_crop_code = classified.withColumn("tipo_cultivo", as_code("cultivo"))
    return loader.with_grant_ids(draft, with_crop_code, col("outcome") == INSERTED)


def _write_grants_and_ledger(
    draft: Draft, rows: DataFrame, program: Program, last_known_recipient: int
) -> None:
    """Append a grant and detail row for each row with a grant id, and record all rows in the ledger."""
    new_grants = rows.filter(isnotnull("beneficio_id"))
    outcome = col("outcome")
    message = first_matching_label(
        {text: outcome == failure for failure, text in FAILURE_MESSAGES.items()}
    )
    ledger_columns = {
        "status": when(outcome == INSERTED, OK).otherwise(outcome),
        "error_message": when(outcome == INVALID, col("error_message")).otherwise(
            message
        ),
    }
    run_concurrently(
        draft.spark,
        partial(draft.append, "beneficio", loader.to_grant_rows(new_grants)),
        partial(loader.add_details, draft, new_grants, program),
        partial(
            loader.record_outcomes,
            draft,
            rows.withColumns(ledger_columns),
            last_known_recipient,
        ),
    )


def benefit_insert_if_absent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append pending seed rows as grants, unless the person has a seed grant on that day.

    The load is idempotent, and also skips rows already processed by any other load. Rows without
    a person or a date stay pending. Returns each row's person, date and `outcome`, which are also
    written to `seed_insert_outcomes`.
    """
    pending = read_table(spark, data_dir, SEEDS.staging_table).filter(is_pending())
    rows = seed_benefits(pending).withColumn("cedula", trimmed("cedula"))
    outcome = col("outcome")
    outcome_counts = {name: count_if(outcome == name) for name in OUTCOMES}
    with temporary_steps(spark), Warehouse(spark, warehouse_dir).update() as draft:
        draft.adopt(data_dir, "beneficiario", "beneficio", SEEDS.staging_table)
        draft.create(LEDGER, LEDGER_SCHEMA)
        recipients_by_cedula = prefilter_by_keys(
            draft.read("beneficiario"), rows, "cedula"
        ).groupBy("cedula")
        recipient_ids = recipients_by_cedula.agg(F.min("id").alias("beneficiario_id"))
        flagged = loader.with_is_loaded(draft, rows, [SEEDS])
        resolved = materialize(skew_join(flagged, recipient_ids, "cedula"))
        final_outcome = when(
            col("is_loaded") & (outcome == INSERTED), EXISTS
        ).otherwise(outcome)
        classified = classify_seed_benefits(resolved, draft.read("beneficio"))
        with_grant_ids = _assign_grant_ids(
            draft, classified.withColumn("outcome", final_outcome)
        )
        rows_to_write = with_grant_ids.filter(
            ~col("is_loaded") & ~outcome.isin(*FAILURE_MESSAGES)
        )
        _write_grants_and_ledger(
            draft, rows_to_write, SEEDS, draft.highest_id("beneficiario")
        )
        report = with_grant_ids.selectExpr(
            "id", "beneficiario_id", "fecha_entrega AS fecha", "outcome"
        )
        result = draft.replace("seed_insert_outcomes", report, outcome_counts)
    log.info("seed benefits: %s", result.metrics)
    return result.rows


def entity_upsert_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean and validate the pending seed and fertilizer rows, and load the valid ones by upsert.

    The rows pass through the same steps and tables as in `seed_transform_job` and
    `fertilizer_transform_job`, and then through `load_by_upsert`. Each program is committed
    atomically. The quarantine tables retain invalid rows from earlier runs, and programs with no
    pending rows are skipped.

    Returns the number of rows per `program`, `entity` and `action`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    summaries = [spark.createDataFrame([], ACTION_COUNTS_SCHEMA).limit(0)]
    for program, validate_batch in (
        (SEEDS, judge_seeds),
        (FERTILIZER, judge_fertilizer),
    ):
        with warehouse.step() as draft:
            loader.open_store(draft, data_dir)
            draft.adopt(data_dir, program.staging_table)
            staged = read_table(spark, data_dir, program.staging_table)
            pending = loader.filter_unloaded_staging_rows(draft, staged, program)
            if pending.isEmpty():
                continue
            validated = validate_batch(draft, pending, as_of, keep_invalid=True).rows
            valid, invalid = validated.filter("es_valido"), validated.filter(
                ~col("es_valido")
            )
            if program is SEEDS:
                batch = standard_seed_benefits(valid)
            else:
                batch = to_common_schema(valid, program)
            counts_by_entity = load_by_upsert(draft, batch, invalid, program)
        for entity, counts in counts_by_entity.items():
            action_counts = {
                action: {"row_count": lit(count)} for action, count in counts.items()
            }
            label_columns = alias_columns(program=lit(program.tag), entity=lit(entity))
            summaries.append(
                spark.range(0, 1, 1, 1).select(
                    *label_columns, explode_named_rows("action", action_counts)
                )
            )
    return union_all(summaries).filter(col("row_count") > 0)


def load_by_upsert(
    draft: Draft, valid: DataFrame, invalid: DataFrame, program: Program
) -> dict[str, dict[str, int]]:
    """Load one program's validated rows into an open store, and record all of them in the ledger.

    Upserts organizations, locations and persons, and enrolls the persons in the program and their
    associations. Then inserts grants: at most one per person and day for seeds, and without
    deduplication for other programs.

    Args:
        draft: A transaction on which `open_store` has been called.
        valid: The deliveries to load. The `person` column, if present, is used as the person key.
        invalid: The `id`, `fingerprint` and `errors` of the rejected rows, which produce no grant.
        program: The program that the rows belong to.

    Returns:
        Row counts by entity and action.
    """
    # Compute keys and outcomes on a narrow projection, then join back to the full rows only once.
    batch = with_person_key(clean_batch(valid)).withColumn(
        "row", struct("id", fingerprint(valid))
    )
    last_known_recipient = draft.highest_id("beneficiario")
    organization_result, location_result, (person_result, resolved) = run_concurrently(
        draft.spark,
        partial(
            upsert_organizations, draft, batch, draft.read("beneficiario_asociacion")
        ),
        partial(
            upsert_places,
            draft,
            batch,
            program,
            clean_addresses(draft.read("direccion")),
        ),
        partial(_upsert_persons_with_addresses, draft, batch),
    )
    if program is SEEDS:
        classified = classify_seed_benefits(
            materialize(resolved), draft.read("beneficio")
        )
    else:
        outcome = first_matching_label({NO_PERSON: isnull("beneficiario_id")}, INSERTED)
        classified = resolved.withColumn("outcome", outcome)
    row_outcomes = classified.select(
        "row", "direccion_id", "beneficiario_id", "outcome"
    ).distinct()
    with_location_key = batch.withColumn("place_key", place_key("recinto"))
    with_outcomes = with_location_key.join(
        materialize(row_outcomes), "row", "left"
    ).drop("row")
    rejection_columns = alias_columns(
        source=lit(program.staging_table),
        outcome=lit(INVALID),
        error_message=concat(lit("broken rules: "), array_join("errors", ", ")),
    )
    rows = _assign_grant_ids(
        draft,
        union_all(
            [with_outcomes, invalid.select("id", "fingerprint", *rejection_columns)]
        ),
    )

    links = rows.select(
        "source",
        "id",
        "outcome",
        "beneficio_id",
        "beneficiario_id",
        "direccion_id",
        "place_key",
        "asociacion",
    )
    outcome_counts = {
        name: count_if(col("outcome") == name) for name in (*OUTCOMES, INVALID)
    }
    enrollment_result, membership_result, link_result, *_ = run_concurrently(
        draft.spark,
        partial(_append_enrollments, draft, rows),
        partial(registers.add_memberships, draft, rows),
        partial(draft.append, DELIVERY_LINKS, links, outcome_counts),
        partial(registers.add_associations, draft, rows),
        partial(registers.add_crops, draft, rows),
        partial(_write_grants_and_ledger, draft, rows, program, last_known_recipient),
    )
    return {
        "organizations": organization_result.tally(),
        "places": location_result.tally(),
        "persons": person_result.tally(),
        "recipients": {INSERTED: enrollment_result.count},
        "memberships": {INSERTED: membership_result.count},
        "benefits": link_result.metrics,
    }


def _upsert_persons_with_addresses(
    draft: Draft, batch: DataFrame
) -> tuple[MergeResult, DataFrame]:
    """Upsert the batch's persons, filling missing addresses from their deliveries.

    Also returns each `row` with its id, date, `beneficiario_id` and the delivery's `direccion_id`.
    """
    with_address = batch.withColumn(
        "address", address_struct("recinto", "coord_x", "coord_y")
    )
    addresses = registers.resolve_addresses(
        draft, with_address.filter(isnotnull("canton"))
    )
    passthrough_columns = ("row", "id", "fecha_entrega", "person")
    person_rows = with_address.select(*passthrough_columns, *PERSON_FIELDS, "address")
    with_address_ids = materialize(
        registers.with_address_id(person_rows, addresses).drop("address")
    )
    (person_result, person_ids), _ = run_concurrently(
        draft.spark,
        partial(upsert_persons, draft, with_address_ids, "direccion_id"),
        partial(registers.add_addresses, draft, addresses),
    )
    return person_result, skew_join(
        with_address_ids.select(*passthrough_columns, "direccion_id"),
        person_ids,
        "person",
    )


def _append_enrollments(draft: Draft, rows: DataFrame) -> WriteResult:
    """Append an enrollment for each new (person, program) pair, based on its first delivery."""
    keys = ["beneficiario_id", "program"]
    recipient_rows = rows.filter(isnotnull("beneficiario_id"))
    incoming = deduplicate_by_key(
        recipient_rows.select(*keys, "id", "asociacion", "place_key"), keys
    ).drop("id")
    existing = draft.read_or_empty(ENROLLMENTS, incoming).select(*keys)
    return draft.append(ENROLLMENTS, absent_from(incoming, existing, keys))
