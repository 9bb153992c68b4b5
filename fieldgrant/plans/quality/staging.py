"""Staging table profiles: load status, past errors, value distributions and pending row issues."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    when,
)

from fieldgrant.functions.coordinates import (
    X_AXIS_RANGES,
    Y_AXIS_RANGES,
    coordinate_status,
    is_invalid_coordinate,
)
from fieldgrant.functions.numbers import safe_percent, safe_divide
from fieldgrant.functions.text import (
    classify_by_keywords,
    null_if_in,
    fill_null,
    tidied,
    trimmed,
)
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import explode_named_rows, alias_columns, union_all
from fieldgrant.plans.operational.intake import full_name
from fieldgrant.programs import FERTILIZER, MECHANIZATION, PROGRAMS, SEEDS
from fieldgrant.sources.deliveries import is_pending, read_deliveries
from fieldgrant.sources.tables import read_table

# Load error categories and their keywords. The first matching category takes precedence.
ERROR_CATEGORIES = {
    "Coordinate Validation": ("coordinate", "latitud", "longitud"),
    "Cédula Validation": ("cedula", "cédula"),
    "Date Validation": ("fecha", "date"),
    "Missing Required Fields": ("missing", "required"),
    "Format/Type Validation": ("format", "tipo"),
}

MIN_ID_LENGTH = 8


def raw_cedula() -> Column:
    """Return the national ID as staged, converting the exported string "None" to null."""
    return null_if_in(col("cedula"), ["None"])


def status_report(deliveries: DataFrame, source: str) -> DataFrame:
    """Return a one-row summary of a staging table's load progress and pending row issues."""
    processed_count = count_if("processed")
    success_count = count_if(col("processed") & isnull("error_message"))
    is_id_too_short = length(trimmed(fill_null("cedula", ""))) < MIN_ID_LENGTH
    missing_name = lower(trimmed(fill_null("nombres_completos", ""))).isin(
        "", "none", "null"
    )
    return deliveries.agg(
        *alias_columns(
            source=lit(source),
            total=count("*"),
            processed=processed_count,
            pending=count_if(is_pending()),
            errors=count("error_message"),
            success_pct=fill_null(safe_percent(success_count, processed_count), 0.0),
            pending_bad_ids=count_if(is_pending() & is_id_too_short),
            pending_no_name=count_if(is_pending() & missing_name),
        )
    )


def staging_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staging table's processed, pending and failed row counts and success rate."""
    return union_all(
        status_report(
            read_deliveries(spark, data_dir, [program]), program.staging_table
        )
        for program in PROGRAMS
    )


def load_error_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify past load errors by keyword and count them per staging table and category."""
    failed_df = read_deliveries(spark, data_dir).filter(isnotnull("error_message"))
    category = classify_by_keywords(
        col("message"), ERROR_CATEGORIES, "Other Validation"
    )
    return (
        failed_df.withColumn("message", lower("error_message"))
        .groupBy("source", category.alias("category"))
        .agg(*alias_columns(errors=count("*"), first_id=F.min("id")))
    )


def coordinate_issue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate x and y validation status for staging tables with string coordinates."""
    deliveries = read_deliveries(spark, data_dir, [SEEDS, FERTILIZER, MECHANIZATION])
    status_cols = alias_columns(
        x_status=coordinate_status(col("coord_x"), X_AXIS_RANGES),
        y_status=coordinate_status(col("coord_y"), Y_AXIS_RANGES),
    )
    return deliveries.groupBy("source", *status_cols).agg(
        *alias_columns(row_count=count("*"), failed_rows=count("error_message"))
    )


def person_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many people would be lost by dropping incomplete seed staging rows."""
    cedula, name, acta, canton = (
        null_if_in(col(column), ["", "None"])
        for column in ("cedula", "nombres_apellidos", "numero_acta", "canton")
    )
    is_incomplete = acta.isNull() | name.isNull() | canton.isNull()
    funnel = read_table(spark, data_dir, SEEDS.staging_table).agg(
        *alias_columns(
            total=count("*"),
            distinct_names=count_distinct(name),
            distinct_ids=count_distinct(cedula),
            distinct_persons=count_distinct(coalesce(cedula, name)),
            invalid_names=count_if(
                name.isNull() | lower(name).isin("none", "nan", "null")
            ),
            missing_acta=count_if(acta.isNull()),
            missing_name=count_if(name.isNull()),
            missing_canton=count_if(canton.isNull()),
            incomplete=count_if(is_incomplete),
            complete_names=count_distinct(when(~is_incomplete, name)),
        )
    )
    return funnel.withColumn(
        "persons_lost", col("distinct_persons") - col("complete_names")
    )


def staging_value_distribution(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the most frequent raw crop, canton, association and status values per staging table.

    Includes each value's row count, pending row count and percentage of the table's rows.
    """
    deliveries = read_deliveries(spark, data_dir)
    fields = {
        "crop": "cultivo",
        "canton": "canton",
        "association": "asociacion",
        "status": "estado",
    }
    unpivoted_df = deliveries.unpivot(
        ["source", "processed"],
        [col(column).alias(field) for field, column in fields.items()],
        "field",
        "value",
    )
    counts = (
        unpivoted_df.filter(isnotnull("value"))
        .groupBy("source", "field", "value")
        .agg(*alias_columns(row_count=count("*"), pending=count_if(is_pending())))
    )
    top_values = top_n_per_group(
        counts, top, [desc("row_count"), "value"], within=["source", "field"]
    )
    table_sizes = broadcast(
        deliveries.groupBy("source").count()
    )  # One row per program.
    return top_values.join(table_sizes, "source").select(
        "source",
        "field",
        "position",
        "value",
        "row_count",
        "pending",
        safe_percent(col("row_count"), col("count")).alias("pct"),
    )


def fertilizer_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fertilizer staging in one row: distinct people and locations, units and prices."""
    cedula = raw_cedula()
    geo_levels = {"cantons": "canton", "parishes": "parroquia", "hamlets": "recinto"}
    distinct_count_cols = {
        **geo_levels,
        "associations": "asociaciones",
        "prices": "precio_kit",
    }
    product_cols = {
        "nitrogen": "fertilizante_nitrogenado",
        "npk": "npk_elementos_menores",
        "foliar": "organico_foliar",
    }
    unit_measures = {}
    for product, column in product_cols.items():
        unit_measures |= {
            f"mean_{product}": avg(column),
            f"max_{product}": F.max(column),
        }
    return read_table(spark, data_dir, FERTILIZER.staging_table).agg(
        *alias_columns(
            total=count("*"),
            rows_with_id=count(cedula),
            distinct_ids=count_distinct(cedula),
            distinct_names=count_distinct(
                when(cedula.isNotNull(), col("nombres_apellidos"))
            ),
            places=count_distinct(
                *(fill_null(level, "") for level in geo_levels.values())
            ),
            **{
                name: count_distinct(column)
                for name, column in distinct_count_cols.items()
            },
            **unit_measures,
            mean_price=safe_divide(F.sum("precio_kit"), count("precio_kit")),
            min_price=F.min("precio_kit"),
            max_price=F.max("precio_kit"),
        )
    )


def cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the national IDs shared by each pair of staging tables.

    Avoids joins by counting rows per ID and table, then deriving all six pairs from those counts.
    """
    sources = sorted(program.staging_table for program in PROGRAMS)
    deliveries_with_id = read_deliveries(spark, data_dir).filter(
        raw_cedula().isNotNull()
    )
    per_id = deliveries_with_id.groupBy("cedula").agg(
        *(count_if(col("source") == source).alias(source) for source in sources)
    )
    in_source = {source: col(source) > 0 for source in sources}
    pair_rows = [
        {
            "source_a": lit(source_a),
            "source_b": lit(source_b),
            "rows_a": fill_null(F.sum(source_a), 0),
            "rows_b": fill_null(F.sum(source_b), 0),
            "ids_a": count_if(in_source[source_a]),
            "ids_b": count_if(in_source[source_b]),
            "ids_in_both": count_if(in_source[source_a] & in_source[source_b]),
        }
        for source_a, source_b in combinations(sources, 2)
    ]
    return per_id.select(explode_named_rows("pair", dict(enumerate(pair_rows)))).drop(
        "pair"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and non-null and non-blank counts, in one pass."""

    def build_column_stats(name: str, dtype: str) -> dict[str, Column]:
        non_blank = (
            count_if(col(name).rlike(r"(?U)\S")) if dtype == "string" else count(name)
        )
        return {
            "data_type": lit(dtype),
            "row_count": count("*"),
            "non_null": count(name),
            "filled": non_blank,
        }

    column_stats = {name: build_column_stats(name, dtype) for name, dtype in df.dtypes}
    profile = df.select(explode_named_rows("column_name", column_stats))
    return profile.withColumn(
        "filled_pct", safe_percent(col("filled"), col("row_count"))
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of every column in the staging tables.

    A string counts as `filled` only if it is not blank. Each table is scanned once.
    """
    return union_all(
        profile_columns(read_table(spark, data_dir, table)).select(
            lit(table).alias("source"), "*"
        )
        for table in (program.staging_table for program in PROGRAMS)
    )


def pending_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending rows that would fail a strict load, per staging table with pending rows.

    Uses the same string cleaning as the strict rules and builds full names as the loads do.
    `would_fail` counts each failing row once, even if it fails multiple checks.
    """
    missing_name = isnull(tidied(full_name()))
    missing_crop = isnull(tidied("cultivo"))
    failure_flags = {
        "no_name": missing_name,
        "no_canton": isnull(tidied("canton")),
        "association_without_name": missing_name & isnotnull(tidied("asociacion")),
        "area_without_crop": missing_crop & (col("hectareas") > 0),
        "bad_coordinates": is_invalid_coordinate(tidied("coord_x"), X_AXIS_RANGES)
        | is_invalid_coordinate(tidied("coord_y"), Y_AXIS_RANGES),
    }
    flagged_df = (
        read_deliveries(spark, data_dir).filter(is_pending()).withColumns(failure_flags)
    )
    return flagged_df.groupBy("source").agg(
        count("*").alias("pending"),
        *(count_if(flag).alias(flag) for flag in failure_flags),
        count_if(greatest(*failure_flags)).alias("would_fail"),
    )
