"""Reports on grant recipients: totals, rankings and gender distribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from fieldgrant.functions.numbers import (
    TOTAL,
    safe_percent,
    rounded_ratio,
    total,
    total_or_zero,
)
from fieldgrant.functions.text import as_code, fill_null, map_synonyms
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.reports.measures import (
    is_input_program,
    value_for_program,
    recipient_subtotals,
)
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources.store import read_grants, read_recipients, with_seed_flag

COMBINED = "combined"

# Gender reporting categories and the source values that map to each.
GENDER_GROUPS = {"Masculino": ("M", "MASCULINO"), "Femenino": ("F", "FEMENINO")}


def recipient_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grant count, total amount and mean amount per registered recipient and program."""
    subtotals = recipient_subtotals(read_grants(spark, data_dir))
    return subtotals.join(read_recipients(spark, data_dir), "beneficiario_id").select(
        "program",
        "beneficiario_id",
        "nombres_completos",
        "grants",
        col("amount").cast(TOTAL),
        rounded_ratio(col("amount"), col("priced")).alias("mean_amount"),
    )


def top_recipients(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top recipients by total amount per program and for seeds and fertilizer combined.

    `scope` is either the program tag or "combined".
    """
    scopes = when(is_input_program(), array("program", lit(COMBINED)))
    scoped_grants = read_grants(spark, data_dir).withColumn(
        "scope", explode(scopes.otherwise(array("program")))
    )
    input_program_tags = sorted([SEEDS.tag, FERTILIZER.tag])
    totals = scoped_grants.groupBy("scope", "beneficiario_id").agg(
        *alias_columns(grants=count("*"), amount=total("monto")),
        *(bool_or(col("program") == tag).alias(tag) for tag in input_program_tags),
    )
    candidates = totals.join(read_recipients(spark, data_dir), "beneficiario_id")
    order_by = [desc_nulls_last("amount"), "beneficiario_id"]
    programs = concat_ws(", ", *(when(col(tag), tag) for tag in input_program_tags))
    return top_n_per_group(candidates, top, order_by, within=["scope"]).select(
        "scope",
        "position",
        "beneficiario_id",
        "cedula",
        "nombres_completos",
        "telefono",
        "grants",
        "amount",
        rounded_ratio(col("amount"), col("grants")).alias("per_grant"),
        when(col("scope") == COMBINED, programs)
        .otherwise(col("scope"))
        .alias("programs"),
    )


def dual_program_recipients(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Rank recipients of both seed and fertilizer grants by their combined amount."""
    grants = read_grants(spark, data_dir).filter(is_input_program())
    measures = {
        "seed_grants": count_if(col("program") == SEEDS.tag),
        "fertilizer_grants": count_if(col("program") == FERTILIZER.tag),
        "seed_amount": total_or_zero(value_for_program(SEEDS.tag, "monto")),
        "fertilizer_amount": total_or_zero(value_for_program(FERTILIZER.tag, "monto")),
        "amount": total_or_zero("monto"),
    }
    totals = grants.groupBy("beneficiario_id").agg(*alias_columns(**measures))
    dual_program_df = totals.filter(
        (col("seed_grants") > 0) & (col("fertilizer_grants") > 0)
    )
    candidates = dual_program_df.join(
        read_recipients(spark, data_dir), "beneficiario_id"
    )
    per_grant = rounded_ratio(
        col("amount"), col("seed_grants") + col("fertilizer_grants")
    )
    return top_n_per_group(candidates, top, [desc("amount"), "beneficiario_id"]).select(
        "position",
        "beneficiario_id",
        "nombres_completos",
        *measures,
        per_grant.alias("per_grant"),
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered persons and seed recipients by gender group."""
    persons = with_seed_flag(
        read_recipients(spark, data_dir), read_grants(spark, data_dir)
    )
    normalized_df = persons.withColumn("genero", fill_null(as_code("genero"), ""))
    gender = map_synonyms(col("genero"), GENDER_GROUPS, others="No especificado")
    gender_counts = normalized_df.groupBy(gender.alias("gender")).agg(
        *alias_columns(persons=count("*"), seed_recipients=count_if("got_seeds"))
    )
    total_persons = F.sum("persons").over(Window.partitionBy())
    return gender_counts.withColumn("pct", safe_percent(col("persons"), total_persons))
