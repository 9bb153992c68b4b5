"""Reports on grant distribution by province, canton and farmer organization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    row_number,
    trim,
    when,
)

from fieldgrant.functions.numbers import rounded_percent, total_or_zero
from fieldgrant.functions.text import null_if_empty, fill_null
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.reports.measures import (
    is_input_program,
    value_for_program,
    recipient_subtotals,
    subtotal_measures,
)
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources import store
from fieldgrant.sources.lookups import read_cantons
from fieldgrant.sources.tables import read_table
from fieldgrant.workspace import materialize


def _residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipients with a matching address record, including its raw `canton` value."""
    addresses = read_table(spark, data_dir, "direccion")
    return store.with_canton(store.read_recipients(spark, data_dir), addresses, "inner")


def _residents_by_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    canton = fill_null(null_if_empty(trim("canton")), "N/A")
    return _residents(spark, data_dir).withColumn("canton", canton)


def province_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grants by program and province, and rank provinces by distinct recipients."""
    cantons = read_cantons(spark, data_dir)
    residents = store.with_geography(
        _residents(spark, data_dir), cantons, "beneficiario_id"
    )
    subtotals = recipient_subtotals(store.read_grants(spark, data_dir))
    # Count each person only under their first program to avoid double counting per province.
    is_first = col("program") == F.min("program").over(
        Window.partitionBy("beneficiario_id")
    )
    totals = (
        subtotals.join(residents, "beneficiario_id")
        .withColumn("is_first", is_first)
        .groupBy("program", "provincia")
        .agg(*subtotal_measures(), count_if("is_first").alias("people"))
        .withColumn("people", F.sum("people").over(Window.partitionBy("provincia")))
    )
    is_known = col("provincia") != store.NOT_SPECIFIED
    rank = dense_rank().over(
        Window.partitionBy(is_known).orderBy(desc("people"), "provincia")
    )
    return totals.withColumn("province_position", when(is_known, rank)).drop("people")


def canton_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each canton's share of all grants, and rank cantons by seed and fertilizer amount.

    Recipients, amounts and hectares cover those two programs only.
    """
    sum_cols = {
        "seed_amount": value_for_program(SEEDS.tag, "monto"),
        "fertilizer_amount": value_for_program(FERTILIZER.tag, "monto"),
        "hectares": when(is_input_program(), col("hectareas_beneficiadas")),
    }
    grouped = store.read_grants(spark, data_dir).groupBy("beneficiario_id")
    subtotals = grouped.agg(
        *alias_columns(grants=count("*"), got_inputs=bool_or(is_input_program())),
        *(F.sum(value).alias(name) for name, value in sum_cols.items()),
    )
    joined_df = subtotals.join(_residents_by_canton(spark, data_dir), "beneficiario_id")
    canton_totals = joined_df.groupBy("canton").agg(
        *alias_columns(grants=F.sum("grants"), recipients=count_if("got_inputs")),
        *(total_or_zero(name).alias(name) for name in sum_cols),
    )
    global_window = (
        Window.partitionBy()
    )  # Only one row per canton, regardless of grant volume.
    share = rounded_percent(col("grants"), F.sum("grants").over(global_window))
    total_amount = col("seed_amount") + col("fertilizer_amount")
    return canton_totals.select(
        "canton",
        "grants",
        share.cast("decimal(5,2)").alias("pct_of_grants"),
        "recipients",
        *sum_cols,
        row_number()
        .over(global_window.orderBy(total_amount.desc(), "canton"))
        .alias("position"),
    )


def canton_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grants, recipients and amounts by canton and program."""
    subtotals = recipient_subtotals(store.read_grants(spark, data_dir))
    joined_df = subtotals.join(_residents_by_canton(spark, data_dir), "beneficiario_id")
    return joined_df.groupBy("canton", "program").agg(*subtotal_measures())


def organization_distribution(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Aggregate grants by program and farmer organization, counting each grant exactly once.

    `top_position` ranks the top organizations by combined seed and fertilizer amount.
    """
    subtotals = recipient_subtotals(store.read_grants(spark, data_dir))
    joined_df = subtotals.join(
        store.read_main_organizations(spark, data_dir), "beneficiario_id", "left"
    )
    organization = fill_null("organization", store.NO_ORGANIZATION).alias(
        "organization"
    )
    totals = materialize(
        joined_df.groupBy("program", organization).agg(*subtotal_measures())
    )

    candidates = totals.filter(
        is_input_program() & (col("organization") != store.NO_ORGANIZATION)
    )
    org_totals = (
        candidates.groupBy("organization")
        .agg(F.sum("amount").alias("invested"))
        .dropna()
    )
    top_orgs = top_n_per_group(
        org_totals, top, [desc("invested"), "organization"], position="top_position"
    )
    return totals.join(broadcast(top_orgs), "organization", "left").select(
        *totals.columns, "top_position"
    )
