"""Clean and standardize staged rows using program-specific rules. No rows are dropped."""

import logging
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fieldgrant.functions import coordinates
from fieldgrant.functions.national_id import parse_id_or_tax_number
from fieldgrant.functions.numbers import TOTAL, null_if_out_of_range, total_or_zero
from fieldgrant.functions.phones import international_phone, phone_characters
from fieldgrant.functions.text import (
    null_if_empty,
    fill_null,
    plain_spelling,
    map_synonyms,
    tidied,
)
from fieldgrant.operators.dedupe import flag_duplicates
from fieldgrant.operators.reshape import explode_named_rows, alias_columns, union_all
from fieldgrant.programs import FERTILIZER, REPORTING_DATE, SEEDS, Program
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED_TEXT_COLUMNS = """
    numero_acta documento proceso organizacion nombres_apellidos cedula telefono genero canton
    parroquia localidad responsable_agencia cedula_jefe_sucursal sucursal observacion
    actualizacion rubro""".split()
SEED_DECIMAL_COLUMNS = """
    hectarias_totales hectarias_beneficiadas precio_unitario inversion score_quintil""".split()
# Required seed columns, keyed by the name of their null-check rule.
SEED_REQUIRED_COLUMNS = {
    "missing_acta": "numero_acta",
    "missing_name": "nombres_apellidos",
    "missing_canton": "canton",
}

# Seed program mappings: canonical value -> synonyms.
SEED_GENDERS = {"M": ("MASCULINO", "HOMBRE", "M"), "F": ("FEMENINO", "MUJER", "F")}
SEED_CROPS = {
    "ARROZ": ("ARROZ",),
    "MAIZ": ("MAIZ",),
    "SOYA": ("SOYA", "SOJA"),
    "CACAO": ("CACAO",),
    "BANANO": ("BANANO",),
    "PLATANO": ("PLATANO",),
}
SEED_STATUSES = {
    "RECIBIDO": ("ENTREGADO",),
    "PENDIENTE": ("EN PROCESO",),
    "CANCELADO": ("ANULADO",),
}

# Fertilizer program mappings. This program records coffee as cacao.
FERTILIZER_GENDERS = {
    "MASCULINO": ("M", "MASC", "HOMBRE"),
    "FEMENINO": ("F", "FEM", "MUJER"),
}
FERTILIZER_CROPS = {"MAIZ": ("MAÍZ",), "PLATANO": ("PLÁTANO",), "CACAO": ("CAFE",)}

# Fertilizer cleaning rule -> columns it applies to.
FERTILIZER_RULES = {
    "text": ("nombres_apellidos", "asociaciones", "canton", "parroquia", "recinto"),
    "gender": ("genero",),
    "crop": ("cultivo",),
    "national_id": ("cedula",),
    "phone": ("telefono",),
    "coordinates": ("coord_x", "coord_y"),
    "age": ("edad",),
    "date": ("fecha_entrega",),
}
FERTILIZER_COLUMNS = [
    column for columns in FERTILIZER_RULES.values() for column in columns
]


def read_staged(spark: SparkSession, data_dir: str, program: Program) -> DataFrame:
    """Read a program's staging table."""
    return read_table(spark, data_dir, program.staging_table)


def clean_text_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Normalize the text in the given columns."""
    return rows.withColumns({column: tidied(column) for column in columns})


def seed_ranges(as_of: date) -> dict[str, tuple[str, object, object]]:
    """Return the seed range checks as a mapping of rule name to (column, min, max)."""
    return {
        "age_range": ("edad", 18, 100),
        "quintile_range": ("quintil", 1, 5),
        "year_range": ("anio", 2000, 2030),
        "date_range": ("fecha_retiro", date(2000, 1, 1), as_of + timedelta(days=365)),
    }


def clean_seeds(rows: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Clean text, null out-of-range values, fill defaults, and flag incomplete or duplicate rows."""
    cleaning_exprs = {
        name: when(col(name) >= 0, col(name)) for name in SEED_DECIMAL_COLUMNS
    }
    for name in ("hectarias_beneficiadas", "inversion"):
        cleaning_exprs[name] = (
            cleaning_exprs[name].otherwise(0).cast(rows.schema[name].dataType)
        )
    for name, low, high in seed_ranges(as_of).values():
        cleaning_exprs[name] = null_if_out_of_range(col(name), low, high)
    cleaned_df = clean_text_columns(rows, *SEED_TEXT_COLUMNS).withColumns(
        {
            **cleaning_exprs,
            "observacion": fill_null("observacion", "SIN OBSERVACION"),
            "tipo_cultivo": col("cultivo"),
            "tiene_campos_requeridos": reduce(
                and_, map(isnotnull, SEED_REQUIRED_COLUMNS.values())
            ),
        }
    )
    return flag_duplicates(
        cleaned_df.drop("es_duplicado"), "numero_acta", "es_duplicado"
    )


def cap_areas(rows: DataFrame) -> DataFrame:
    """Cap the benefited area at the total farm area when both are non-null."""
    benefited_area = col("hectarias_beneficiadas")
    farm_area = col("hectarias_totales")
    return rows.withColumn(
        "hectarias_beneficiadas",
        when(benefited_area > farm_area, farm_area).otherwise(benefited_area),
    )


def standardize_seeds(rows: DataFrame) -> DataFrame:
    """Standardize gender, phone and location names; add `tipo_cultivo` and `estado`."""
    name_columns = ("cultivo", "canton", "parroquia", "localidad")
    cleaned_df = clean_text_columns(rows, "genero", "observacion", *name_columns)
    return cleaned_df.withColumns(
        {name: plain_spelling(name) for name in name_columns}
    ).withColumns(
        {
            "genero": map_synonyms(col("genero"), SEED_GENDERS, others="O"),
            "telefono": international_phone("telefono"),
            "tipo_cultivo": map_synonyms(col("cultivo"), SEED_CROPS, others="OTRO"),
            "estado": fill_null(
                map_synonyms(col("observacion"), SEED_STATUSES), "SIN ESTADO"
            ),
        }
    )


def repaired_seed_coordinates() -> dict[str, Column]:
    """Return repaired `x` and `y` expressions for seed rows, null unless inside the country."""
    axis_ranges = {"x": coordinates.X_AXIS_RANGES, "y": coordinates.Y_AXIS_RANGES}
    return {
        axis: coordinates.null_unless_strictly_in_bounds(
            coordinates.leading_coordinate(f"coordenada_{axis}"), ranges
        )
        for axis, ranges in axis_ranges.items()
    }


def clean_fertilizer(rows: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Apply `FERTILIZER_RULES` and add a `corrections` struct counting changed values per rule."""
    with_originals_df = rows.withColumn("_staged", struct(*FERTILIZER_COLUMNS))
    cleaned_df = clean_text_columns(
        with_originals_df, *FERTILIZER_RULES["text"], "genero", "cultivo"
    ).withColumns(
        {
            "genero": map_synonyms(col("genero"), FERTILIZER_GENDERS),
            "cultivo": map_synonyms(col("cultivo"), FERTILIZER_CROPS),
            "cedula": parse_id_or_tax_number("cedula"),
            "telefono": phone_characters("telefono"),
            "coord_x": null_if_empty(coordinates.clean_coordinate_text("coord_x")),
            "coord_y": null_if_empty(coordinates.clean_coordinate_text("coord_y")),
            "edad": null_if_out_of_range(col("edad"), 0, 120),
            "fecha_entrega": null_if_out_of_range(
                col("fecha_entrega"), date(2020, 1, 1), as_of
            ),
        }
    )
    change_counts = {
        rule: expr(
            " + ".join(f"int(NOT {name} <=> _staged.{name})" for name in columns)
        )
        for rule, columns in FERTILIZER_RULES.items()
    }
    return cleaned_df.withColumn(
        "corrections", struct(*alias_columns(**change_counts))
    ).drop("_staged")


def correction_counts() -> dict[str, Column]:
    """Return aggregate expressions that sum corrections per rule in `clean_fertilizer` output."""
    return {
        f"corrected_{rule}": F.sum(f"corrections.{rule}") for rule in FERTILIZER_RULES
    }


def seed_cleaning(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    cap_area: bool = False,
) -> DataFrame:
    """Clean staged seed rows: normalize text, null out-of-range values, and add quality flags.

    `tiene_campos_requeridos` is true when receipt number, name and canton are all present.
    `es_duplicado` is true when an earlier row has the same receipt number. If `cap_area` is set,
    the benefited area is capped at the total farm area.
    """
    cleaned_df = clean_seeds(read_staged(spark, data_dir, SEEDS), as_of)
    return (cap_areas(cleaned_df) if cap_area else cleaned_df).select(
        "id",
        *SEED_TEXT_COLUMNS,
        "tipo_cultivo",
        "edad",
        "quintil",
        "anio",
        *SEED_DECIMAL_COLUMNS,
        "fecha_retiro",
        "tiene_campos_requeridos",
        "es_duplicado",
    )


def seed_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize gender, phone, crop, location and delivery status in staged seed rows."""
    return standardize_seeds(read_staged(spark, data_dir, SEEDS)).select(
        "id",
        "genero",
        "telefono",
        "tipo_cultivo",
        "canton",
        "parroquia",
        "localidad",
        "estado",
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates of staged seed rows, repairing concatenated values."""
    seeds = read_table(spark, data_dir, SEEDS.staging_table)
    return seeds.select("id", *alias_columns(**repaired_seed_coordinates()))


def fertilizer_cleaning(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean staged fertilizer rows, write `fertilizer_clean`, and log corrections per rule."""
    cleaned_df = clean_fertilizer(read_staged(spark, data_dir, FERTILIZER), as_of)
    with Warehouse(spark, warehouse_dir).update() as txn:
        output_df = cleaned_df.select("id", *FERTILIZER_COLUMNS, "corrections")
        result = txn.replace(
            "fertilizer_clean", output_df, correction_counts(), ["corrections"]
        )
    log.info("fertilizer cleaning: %s", result.metrics)
    return txn.read("fertilizer_clean")


def cleaning_statistics(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the staged seed rows that each cleaning rule would correct or flag.

    The `area_cap` row also reports the hectares that capping at the total farm area would remove.
    """
    seeds = clean_text_columns(
        read_table(spark, data_dir, SEEDS.staging_table),
        *SEED_REQUIRED_COLUMNS.values(),
    )
    excess_area = col("hectarias_beneficiadas") - col("hectarias_totales")
    rules = {
        **{
            rule: ~col(name).between(*bounds)
            for rule, (name, *bounds) in seed_ranges(as_of).items()
        },
        "negative_number": reduce(
            or_, (col(name) < 0 for name in SEED_DECIMAL_COLUMNS)
        ),
        **{rule: isnull(name) for rule, name in SEED_REQUIRED_COLUMNS.items()},
        "area_cap": excess_area > 0,
    }
    rule_metrics = {
        rule: {
            "rows_affected": count_if(condition),
            "hectares_cut": lit(None).cast(TOTAL),
        }
        for rule, condition in rules.items()
    }
    rule_metrics["area_cap"]["hectares_cut"] = total_or_zero(
        when(excess_area > 0, excess_area)
    )
    # Count duplicates separately so that only receipt numbers are shuffled, not the other counters.
    duplicate_metrics = {
        "rows_affected": count("numero_acta") - count_distinct("numero_acta")
    }
    return union_all(
        seeds.select(explode_named_rows("rule", metrics))
        for metrics in (rule_metrics, {"repeated_acta": duplicate_metrics})
    )
