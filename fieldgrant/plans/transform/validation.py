"""Validation rules for deliveries: a strict set, and a lenient set that repairs national ids first."""

import logging
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    year,
)

from fieldgrant.functions import national_id
from fieldgrant.functions.coordinates import (
    X_AXIS_RANGES,
    Y_AXIS_RANGES,
    is_invalid_coordinate,
)
from fieldgrant.functions.numbers import safe_percent
from fieldgrant.operators.joins import absent_from, matching, filter_to_batch_range
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.operators.rules import (
    Rules,
    failed_rules,
    rule_violation_counts,
    validate,
)
from fieldgrant.plans.transform.cleaning import read_staged, clean_text_columns
from fieldgrant.programs import SEEDS
from fieldgrant.sources.warehouse import Draft, Warehouse, WriteResult

log = logging.getLogger(__name__)

VALIDATED_TEXT_COLUMNS = (
    "cedula",
    "nombres_apellidos",
    "organizacion",
    "cultivo",
    "coordenada_x",
    "coordenada_y",
)

STRICT_AMOUNT_ABS_TOLERANCE = Decimal("0.01")
LENIENT_AMOUNT_REL_TOLERANCE = Decimal("0.1")
LENIENT_AREA_FACTOR = Decimal("1.5")


def _amount_difference() -> Column:
    return F.abs(
        col("hectarias_beneficiadas") * col("precio_unitario") - col("inversion")
    )


def _year_differs() -> Column:
    return year("fecha_retiro") != col("anio")


def _id_without_name() -> Column:
    return isnotnull("cedula") & isnull("nombres_apellidos")


def strict_rules() -> Rules:
    """Return the strict validation rules for seed rows with cleaned text columns."""
    return {
        "CEDULA": national_id.strict_verdict(col("cedula")) != national_id.STATUS_OK,
        "ANIO": _year_differs(),
        "INVERSION": _amount_difference() > STRICT_AMOUNT_ABS_TOLERANCE,
        "HECTAREAS": col("hectarias_beneficiadas") > col("hectarias_totales"),
        "COORD_X": is_invalid_coordinate(col("coordenada_x"), X_AXIS_RANGES),
        "COORD_Y": is_invalid_coordinate(col("coordenada_y"), Y_AXIS_RANGES),
        "SIN_BENEFICIARIO": isnotnull("organizacion") & isnull("nombres_apellidos"),
        "SIN_CULTIVO": (col("hectarias_beneficiadas") > 0) & isnull("cultivo"),
    }


def validate_leniently(rows: DataFrame) -> DataFrame:
    """Add `cedula_corregida`, `errors` and `es_valido` to seed rows with cleaned text columns.

    The repaired national id is used if it passes validation; otherwise the original is kept.
    """
    repaired_id = col("cedula_corregida")
    is_valid_id = national_id.passes_lenient_validation(repaired_id)
    area_limit = col("hectarias_totales") * LENIENT_AREA_FACTOR
    rules = {
        "CEDULA": ~is_valid_id,
        "HECTAREAS": col("hectarias_beneficiadas") > area_limit,
        "SIN_NOMBRE": _id_without_name(),
    }
    corrected_id = when(
        is_valid_id, national_id.strip_tax_suffix(repaired_id)
    ).otherwise(col("cedula"))
    repaired_rows = rows.withColumn("cedula_corregida", national_id.repaired("cedula"))
    return validate(repaired_rows, rules).withColumn("cedula_corregida", corrected_id)


def lenient_counts() -> dict[str, Column]:
    """Return aggregates that count corrected ids and warnings in `validate_leniently` output."""
    corrected_id = col("cedula_corregida")
    amount = col("inversion")
    return rule_violation_counts(
        {
            "ids_corrected": ~corrected_id.eqNullSafe(col("cedula")),
            "check_digit_warnings": corrected_id.rlike(national_id.TEN_DIGITS_PATTERN)
            & ~national_id.has_valid_check_digit(corrected_id),
            "year_warnings": _year_differs(),
            "amount_warnings": (amount > 0)
            & (_amount_difference() > amount * LENIENT_AMOUNT_REL_TOLERANCE),
            "coordinate_warnings": is_invalid_coordinate(
                col("coordenada_x"), X_AXIS_RANGES
            )
            | is_invalid_coordinate(col("coordenada_y"), Y_AXIS_RANGES),
        }
    )


def validate_fertilizer(rows: DataFrame) -> DataFrame:
    """Add `errors` and `es_valido` to cleaned fertilizer rows, and strip tax suffixes from ids."""
    rules = {
        "CEDULA": ~national_id.passes_lenient_validation(col("cedula")),
        "SIN_NOMBRE": _id_without_name(),
    }
    return validate(rows, rules).withColumn(
        "cedula", national_id.strip_tax_suffix("cedula")
    )


def split_by_validity(
    draft: Draft,
    validated: DataFrame,
    prefix: str,
    metrics: Mapping[str, Column] | None = None,
    keep_invalid: bool = False,
) -> WriteResult:
    """Write validated rows to `<prefix>_valid` and `<prefix>_invalid`, and log the validity rate.

    With `keep_invalid`, previously quarantined rows are retained unless this batch revalidates them.
    """
    valid_table = f"{prefix}_valid"
    invalid_table = f"{prefix}_invalid"
    schemas = {
        valid_table: validated.drop("es_valido", "errors").schema,
        invalid_table: validated.drop("es_valido").schema,
    }
    destination = when(col("es_valido"), valid_table).otherwise(invalid_table)
    if keep_invalid and draft.folders(invalid_table):
        quarantined = draft.read(invalid_table)
        if not matching(
            filter_to_batch_range(quarantined, validated, "id"), validated, "id"
        ).isEmpty():
            draft.replace(invalid_table, absent_from(quarantined, validated, "id"))
    result = draft.route(
        validated,
        destination,
        schemas,
        metrics,
        [invalid_table] if keep_invalid else [],
    )
    valid_pct = 100 * result.metrics[valid_table] / max(result.count, 1)
    log.info(
        "%s: %.1f%% of %d rows are valid; %s",
        prefix,
        valid_pct,
        result.count,
        result.metrics,
    )
    return result


def _read_cleaned_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text_columns(
        read_staged(spark, data_dir, SEEDS), *VALIDATED_TEXT_COLUMNS
    )


def strict_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the strict rules to all staged seed rows, and write valid and invalid rows separately.

    Returns each row's id, validity flag and failed rule codes.
    """
    validated = validate(_read_cleaned_seeds(spark, data_dir), strict_rules())
    with Warehouse(spark, warehouse_dir).update() as draft:
        result = split_by_validity(draft, validated, "seed_strict")
    return result.rows.select("id", "es_valido", "errors")


def flexible_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair national ids, apply the lenient rules, and write valid and invalid seed rows separately.

    Invalid check digits, years, amounts and coordinates only count as warnings, which recovers most
    rows that the strict rules reject. Returns each row's corrected id and validation result.
    """
    validated = validate_leniently(_read_cleaned_seeds(spark, data_dir))
    with Warehouse(spark, warehouse_dir).update() as draft:
        result = split_by_validity(draft, validated, "seed_lenient", lenient_counts())
    return result.rows.select("id", "cedula_corregida", "es_valido", "errors")


def validation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seed rows that fail strict validation, by failed rule and by number of failed rules.

    Rows are pre-aggregated by combination of failed rules, which gives at most 256 groups.
    """
    errors = failed_rules(strict_rules()).alias("errors")
    combination_counts = _read_cleaned_seeds(spark, data_dir).groupBy(errors).count()

    def build_entry(kind: str, label: Column) -> Column:
        return struct(*alias_columns(kind=lit(kind), label=label))

    error_count_entry = build_entry("errors_per_row", size("errors").cast("string"))
    entries = array_append(
        transform("errors", lambda code: build_entry("rule", code)), error_count_entry
    )
    counts = (
        combination_counts.select(
            inline_outer(when(size("errors") > 0, entries)), "count"
        )
        .filter(isnotnull("kind"))
        .groupBy("kind", "label")
        .agg(F.sum("count").alias("row_count"))
    )
    invalid_count = F.sum(when(col("kind") == "errors_per_row", col("row_count")))
    pct_of_invalid = safe_percent(
        col("row_count"), invalid_count.over(Window.partitionBy())
    )
    return counts.withColumn("pct_of_invalid", pct_of_invalid)


def validation_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient validation results for seed rows by campaign year.

    `recovered` rows pass only the lenient rules, and `newly_rejected` rows only the strict ones.
    """
    validated = validate_leniently(_read_cleaned_seeds(spark, data_dir))
    validity_counts = validated.groupBy(
        col("anio").alias("year"),
        (size(failed_rules(strict_rules())) == 0).alias("strict"),
        col("es_valido").alias("lenient"),
    ).count()
    passes_strict = col("strict")
    passes_lenient = col("lenient")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return validity_counts.groupBy("year").agg(
        *alias_columns(
            row_count=F.sum("count"),
            strictly_valid=count_where(passes_strict),
            leniently_valid=count_where(passes_lenient),
            recovered=count_where(passes_lenient & ~passes_strict),
            newly_rejected=count_where(passes_strict & ~passes_lenient),
            strict_pct=safe_percent(count_where(passes_strict), F.sum("count")),
            lenient_pct=safe_percent(count_where(passes_lenient), F.sum("count")),
        )
    )
