"""Approximate reports that scan the grants once and shuffle only one sketch per group and task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from fieldgrant.functions.numbers import sum_or_zero
from fieldgrant.functions.sketches import distinct_sketch, estimate_distinct_count
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.reshape import constant_rows, alias_columns, union_all
from fieldgrant.plans.reports.measures import reported_crop
from fieldgrant.plans.reports.programs import PERCENTILES
from fieldgrant.sources.store import read_grants

ALL = "all"

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def approx_recipient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recipients per program and campaign year, with subtotals labeled "all".

    Subtotals merge the per-group sketches, so recipients in multiple groups are counted once.
    """
    grouped = read_grants(spark, data_dir).groupBy("program", "anio_beneficio")
    sketches = grouped.agg(
        *alias_columns(grants=count("*"), people=distinct_sketch("beneficiario_id"))
    )
    year = fill_null(col("anio_beneficio").cast("string"), "unknown")
    exploded_df = sketches.withColumn(
        "year", explode(array(year, lit(ALL)))
    ).withColumn("program", explode(array("program", lit(ALL))))
    # The grand total is reported even if there are no grants.
    grand_total = constant_rows(spark, "program", [ALL]).withColumn("year", lit(ALL))
    measures = alias_columns(
        grants=sum_or_zero("grants"),
        approx_recipients=estimate_distinct_count(hll_union_agg("people")),
    )
    return (
        union_all([exploded_df, grand_total]).groupBy("program", "year").agg(*measures)
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven grant amount percentiles per program and crop, with one row per percentile.

    Each estimate is an observed amount, and `n` is the exact count of non-null amounts.
    """
    grants_with_amount = read_grants(spark, data_dir).filter(isnotnull("monto"))
    fractions = [percent / 100 for percent in PERCENTILES]
    estimates = grants_with_amount.groupBy("program", reported_crop()).agg(
        *alias_columns(
            n=count("*"),
            amounts=percentile_approx("monto", fractions, PERCENTILE_ACCURACY),
        )
    )
    percentile_rows = inline(arrays_zip(lit(list(PERCENTILES)), "amounts"))
    return estimates.select(
        "*", percentile_rows.alias("percentile", "approx_amount")
    ).select("program", "crop", "percentile", "n", "approx_amount")
