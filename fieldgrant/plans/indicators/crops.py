"""Crop-level subsidy indicators for rice and maize."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from fieldgrant.functions.numbers import TOTAL, safe_percent, sum_or_zero, total_or_zero
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.plans.indicators.budgets import (
    COST_TYPE,
    sum_item_costs_where,
    item_cost,
    read_budgets,
)
from fieldgrant.plans.indicators.growers import read_staple_grants
from fieldgrant.programs import FERTILIZER, MAIZE, MECHANIZATION, PROGRAMS, RICE, SEEDS

# Substring that identifies the ploughing budget item, which the mechanization program covers.
PLOUGHING = "Arado"

# Allowed report filter values. Legacy grants tagged with a crop name have no program.
FILTER_VALUES = {
    "crop": [RICE, MAIZE],
    "program": [program.tag for program in PROGRAMS],
}


def _crop_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    aggs = alias_columns(
        grants=count("*"), hectares=sum_or_zero("hectares"), amount=sum_or_zero("monto")
    )
    return read_staple_grants(spark, data_dir).groupBy("crop", "program").agg(*aggs)


def _build_filter(crop: str | None, program: str | None) -> Column:
    """Build a filter condition from optional, case-insensitive crop and program arguments."""
    condition = lit(True)
    for (column, allowed), value in zip(
        FILTER_VALUES.items(), (crop, program), strict=True
    ):
        if value is None:
            continue
        if value.upper() not in allowed:
            raise ValueError(
                f"unknown {column} {value!r}; choose from {', '.join(allowed)}"
            )
        condition &= col(column) == value.upper()
    return condition


def crop_program_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct staple crop and program pairs with grants, for use as filter options."""
    grants = read_staple_grants(spark, data_dir).filter(
        col("program").isin(FILTER_VALUES["program"])
    )
    return grants.select("crop", "program").distinct()


def crop_program_subsidies(
    spark: SparkSession,
    data_dir: str,
    crop: str | None = None,
    program: str | None = None,
) -> DataFrame:
    """Aggregate area and amount by crop and program, and add the budgeted cost per hectare.

    Crops and programs are also ranked by area. The `crop` and `program` filters are applied last,
    so they do not affect totals or ranks.

    Raises:
        ValueError: The crop is not rice or maize, or the program is unknown.
    """
    condition = _build_filter(crop, program)
    ploughing_item = get(
        F.filter("rubros", lambda item: item["concepto"].contains(PLOUGHING)), 0
    )
    tag = col("program")
    budgeted_cost = (
        when(tag == SEEDS.tag, sum_item_costs_where("categoria", "SEMILLA"))
        .when(tag == FERTILIZER.tag, sum_item_costs_where("categoria", "FERTILIZANTE"))
        .when(tag == MECHANIZATION.tag, item_cost(ploughing_item))
    )
    dimensions = ("crop", "program")
    areas = {
        f"{dim}_area": F.sum("hectares").over(Window.partitionBy(dim))
        for dim in dimensions
    }
    ranks = {
        f"{dim}_position": dense_rank().over(Window.orderBy(desc(f"{dim}_area"), dim))
        for dim in dimensions
    }
    budgets = read_budgets(spark, data_dir)
    totals = _crop_program_totals(spark, data_dir).join(budgets, "crop", "left")
    ranked = totals.withColumns(areas).select(
        "crop",
        "program",
        "grants",
        col("hectares").cast(TOTAL),
        col("amount").cast(TOTAL),
        *alias_columns(
            matrix_cost_ha=fill_null(budgeted_cost, 0).cast(COST_TYPE), **ranks
        ),
    )
    return ranked.filter(condition)


def crop_cost_reduction(
    spark: SparkSession, data_dir: str, crop: str | None = None
) -> DataFrame:
    """Compute each crop's cost reduction from recorded grant amounts, with a breakdown by program.

    Area covered by two programs is counted twice.

    Raises:
        ValueError: The crop is not rice or maize.
    """
    program_amount = struct("program", col("amount").cast(TOTAL).alias("amount"))
    aggs = alias_columns(
        hectares=F.sum("hectares"),
        reduction=F.sum("amount"),
        breakdown=sort_array(collect_list(program_amount)),
    )
    totals = _crop_program_totals(spark, data_dir).filter(_build_filter(crop, None))
    crops = (
        totals.groupBy("crop")
        .agg(*aggs)
        .join(read_budgets(spark, data_dir), "crop", "left")
    )
    cost = col("hectares") * fill_null("cost_ha", 0)
    reduction = col("reduction")
    return crops.select(
        "crop",
        *alias_columns(
            hectares=col("hectares").cast(TOTAL),
            reduction=reduction.cast(TOTAL),
            cost_without=cost.cast("double"),
            cost_with=(cost - reduction).cast("double"),
            reduction_pct=when(cost > 0, safe_percent(reduction, cost)).otherwise(0.0),
        ),
        "breakdown",
    )


def staple_subsidy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rice and maize subsidies by crop, by program and overall; "all" marks a total.

    `pct_of_hectares` is each row's share of the total subsidized area.
    """
    grouped = _crop_program_totals(spark, data_dir).groupingSets(
        [["crop"], ["program"], []], "crop", "program"
    )
    totals = grouped.agg(
        F.sum("grants").alias("grants"),
        *(total_or_zero(name).alias(name) for name in ("hectares", "amount")),
    )
    total_area = when(isnull("crop") & isnull("program"), col("hectares"))
    share = safe_percent(col("hectares"), F.max(total_area).over(Window.partitionBy()))
    return totals.withColumn("pct_of_hectares", share).fillna("all")
