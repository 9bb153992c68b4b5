"""Return on investment of the rice programs: public spending compared with grower savings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, trim, upper, when

from fieldgrant.functions.numbers import (
    TOTAL,
    safe_percent,
    safe_divide,
    sum_or_zero,
    total,
    total_or_zero,
)
from fieldgrant.functions.text import first_matching_label, fill_null
from fieldgrant.operators.joins import scalar
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import explode_named_rows, alias_columns
from fieldgrant.plans.indicators.budgets import read_budgets
from fieldgrant.plans.indicators.growers import MECHANIZATION_RATES
from fieldgrant.programs import FERTILIZER, MECHANIZATION, RICE, SEEDS
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.sources.warehouse import Warehouse

# Assumed markup of each input's market price over the program price.
MARKUPS = {SEEDS.tag: 0.20, FERTILIZER.tag: 0.15}

# Minimum saving per dollar invested for each grade.
EFFICIENCY_GRADES = {"EXCELENTE": 0.8, "BUENA": 0.5, "REGULAR": 0.3}

CHART_SERIES = ("investment", "saving", "coverage_pct", "paid_price", "market_price")

WITH_MECHANIZATION = "with_mechanization"
WITHOUT_MECHANIZATION = "without_mechanization"


def _rice_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three programs' processed rice deliveries and add `units` and `price`.

    Seeds are counted in sacks, fertilizer in kits and mechanization in hectares, at a fixed rate.
    """
    deliveries = read_deliveries(spark, data_dir, [SEEDS, FERTILIZER, MECHANIZATION])
    is_mechanization, is_seed = (
        col("program") == program.tag for program in (MECHANIZATION, SEEDS)
    )
    units = (
        when(is_mechanization, col("hectareas"))
        .when(is_seed, col("entrega"))
        .otherwise(1)
    )
    price = when(is_mechanization, MECHANIZATION_RATES[RICE]).otherwise(col("monto"))
    rice_deliveries = deliveries.filter(
        col("processed") & (upper(trim("cultivo")) == RICE)
    )
    return rice_deliveries.withColumns({"units": fill_null(units, 0), "price": price})


def compute_program_metrics(
    spark: SparkSession, data_dir: str, markups: Mapping[str, float]
) -> DataFrame:
    """Aggregate processed deliveries into one row per rice program in a single pass.

    Program metrics include only deliveries with a positive price. `rice_hectares` is the area of
    all seed deliveries, used as a proxy for the planted area.
    """
    program, price, units, area = map(col, ("program", "price", "units", "hectareas"))
    rice_hectares = total_or_zero(when(program == SEEDS.tag, area))

    def build_metrics(tag: str) -> dict[str, Column]:
        is_included = (program == tag) & (price > 0)
        if tag == MECHANIZATION.tag:
            paid_price = lit(0.0)
            unit_saving = lit(float(MECHANIZATION_RATES[RICE]))
        else:
            paid_price = fill_null(
                safe_divide(F.sum(when(is_included, price)), count_if(is_included)), 0.0
            )
            unit_saving = paid_price * markups[tag]
        return {
            "deliveries": count_if(is_included),
            "hectares": total_or_zero(when(is_included, area)),
            "units": total_or_zero(when(is_included, units)),
            "investment": total_or_zero(when(is_included, units * price)),
            "paid_price": paid_price,
            "market_price": paid_price + unit_saving,
            "saving": sum_or_zero(when(is_included, units)) * unit_saving,
            "rice_hectares": rice_hectares,
        }

    metrics = {
        tag: build_metrics(tag)
        for tag in (SEEDS.tag, FERTILIZER.tag, MECHANIZATION.tag)
    }
    return _rice_deliveries(spark, data_dir).select(
        explode_named_rows("program", metrics)
    )


def _compute_savings(
    spark: SparkSession, data_dir: str, markups: Mapping[str, float]
) -> DataFrame:
    shares = {
        "contribution_pct": safe_percent(
            col("saving"), F.sum("saving").over(Window.partitionBy())
        ),
        "coverage_pct": safe_percent(col("hectares"), col("rice_hectares")),
    }
    return (
        compute_program_metrics(spark, data_dir, markups)
        .withColumns(shares)
        .drop("rice_hectares")
    )


def _unpivot_to_series(savings: DataFrame) -> DataFrame:
    values = [col(name).cast("double").alias(name) for name in CHART_SERIES]
    series = savings.unpivot("program", values, "series", "value")
    return series.select("series", "program", "value")


def rice_program_savings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    markups: Mapping[str, float] = MARKUPS,
) -> DataFrame:
    """Compare each rice program's investment with grower savings relative to market prices.

    The result is written to `rice_savings`, and in long format for charts to `rice_chart_series`.
    """
    with Warehouse(spark, warehouse_dir).update() as txn:
        savings = txn.replace(
            "rice_savings", _compute_savings(spark, data_dir, markups)
        ).rows
        txn.replace("rice_chart_series", _unpivot_to_series(savings))
    return savings


def rice_chart_series(
    spark: SparkSession, data_dir: str, markups: Mapping[str, float] = MARKUPS
) -> DataFrame:
    """Return rice program investment, saving, coverage and prices in long format for charts."""
    return _unpivot_to_series(_compute_savings(spark, data_dir, markups))


def rice_investment_efficiency(
    spark: SparkSession, data_dir: str, markups: Mapping[str, float] = MARKUPS
) -> DataFrame:
    """Grade the rice programs by saving per dollar and compute the added profit per hectare.

    Returns one row including mechanization and one excluding it.
    """

    def build_totals(is_included: Column) -> dict[str, Column]:
        return {
            "deliveries": F.sum(when(is_included, col("deliveries"))),
            "investment": total(when(is_included, col("investment"))),
            "saving": F.sum(when(is_included, col("saving"))),
            "rice_hectares": F.max("rice_hectares"),
        }

    scenarios = {
        WITH_MECHANIZATION: build_totals(lit(True)),
        WITHOUT_MECHANIZATION: build_totals(col("program") != MECHANIZATION.tag),
    }
    rice_budget = read_budgets(spark, data_dir).filter(col("crop") == RICE)
    profit_ha = scalar(rice_budget, F.max("profit_ha").cast("double"))
    efficiency = safe_divide(col("saving"), col("investment"))
    grades = {
        grade: efficiency >= threshold for grade, threshold in EFFICIENCY_GRADES.items()
    }
    saving_ha = safe_divide(col("saving"), col("rice_hectares"))
    metrics = compute_program_metrics(spark, data_dir, markups).select(
        explode_named_rows("scenario", scenarios)
    )
    return metrics.select(
        "scenario",
        "deliveries",
        "investment",
        "saving",
        *alias_columns(
            efficiency=efficiency,
            grade=first_matching_label(
                {**grades, "DEFICIENTE": efficiency.isNotNull()}
            ),
            rice_hectares=col("rice_hectares"),
            profit_without_ha=profit_ha,
            profit_with_ha=profit_ha + saving_ha,
            improvement_pct=safe_percent(saving_ha, profit_ha),
        ),
    )


def rice_executive_summary(
    spark: SparkSession, data_dir: str, markups: Mapping[str, float] = MARKUPS
) -> DataFrame:
    """Summarize rice programs in one row, with mechanization's effect on saving and efficiency."""
    summary_cols = (
        "investment",
        "saving",
        "efficiency",
        "grade",
        "deliveries",
        "rice_hectares",
    )

    def get_metric(name: str, scenario: str = WITH_MECHANIZATION) -> Column:
        return F.max(when(col("scenario") == scenario, col(name)))

    baseline = get_metric("efficiency", WITHOUT_MECHANIZATION)
    return rice_investment_efficiency(spark, data_dir, markups).agg(
        *(get_metric(name).alias(name) for name in (*summary_cols, "improvement_pct")),
        (get_metric("saving") - get_metric("saving", WITHOUT_MECHANIZATION)).alias(
            "mechanization_saving"
        ),
        safe_percent(get_metric("efficiency") - baseline, baseline).alias(
            "mechanization_gain_pct"
        ),
    )


def costliest_rice_deliveries(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """List the highest-cost deliveries in each rice program, with their units and price.

    Useful for spotting mistyped prices or quantities that inflate the totals.
    """
    priced = _rice_deliveries(spark, data_dir).filter(col("price") > 0)
    with_cost = priced.withColumn("cost", (col("units") * col("price")).cast(TOTAL))
    return top_n_per_group(
        with_cost, top, [desc("cost"), "id"], within=["program"]
    ).select("program", "position", "id", "nombres_completos", "units", "price", "cost")
