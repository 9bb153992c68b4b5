"""Per-hectare cost and income for each crop, with costs scaled to the subsidized area."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    lit,
    posexplode,
    struct,
    transform,
    upper,
)

from fieldgrant.functions.numbers import TOTAL, safe_percent, safe_divide
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.sources.store import read_grants
from fieldgrant.sources.tables import read_table

COST_TYPE = "decimal(38,4)"
"""Output type for per-hectare costs; holds quantity times price without rounding."""

# Wide enough for any sum of items, and narrow enough to multiply without losing precision.
_INTERMEDIATE_COST_TYPE = "decimal(24,4)"


def item_cost(item: Column) -> Column:
    """Return the per-hectare cost of a `rubros` item, or 0 if its quantity or price is null."""
    return fill_null(item["cantidad"] * item["precio_unitario"], 0)


def sum_item_costs(predicate: Callable[[Column], Column] | None = None) -> Column:
    """Sum the per-hectare costs of a budget's items, optionally filtered by `predicate`."""
    items = col("rubros") if predicate is None else F.filter("rubros", predicate)
    return aggregate(
        items,
        lit(0).cast(_INTERMEDIATE_COST_TYPE),
        lambda acc, item: (acc + item_cost(item)).cast(_INTERMEDIATE_COST_TYPE),
    )


def sum_item_costs_where(field: str, value: Column | str | bool) -> Column:
    """Sum the per-hectare costs of the budget items whose `field` equals `value`."""
    return sum_item_costs(lambda item: item[field] == value)


def read_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cost matrix, one row per `crop`, and add `cost_ha`, `income_ha` and `profit_ha`."""
    matrix = read_table(spark, data_dir, "matriz_costos").withColumnRenamed(
        "cultivo", "crop"
    )
    income = col("rendimiento") * col("precio_venta")
    budgets = matrix.withColumns({"cost_ha": sum_item_costs(), "income_ha": income})
    return budgets.withColumn("profit_ha", col("income_ha") - col("cost_ha"))


def with_hectares(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Add `hectares`: the total grant area for each row's `crop`, or 0 if it has no grants."""
    crop_areas = grants.groupBy(col("tipo_cultivo").alias("crop")).agg(
        F.sum("hectareas_beneficiadas").alias("hectares")
    )
    joined = df.join(crop_areas, "crop", "left")
    return joined.withColumn("hectares", fill_null("hectares", 0).cast(TOTAL))


def scale_by_hectares(per_hectare: Column) -> Column:
    """Multiply a per-hectare value by the row's `hectares`."""
    return (col("hectares") * per_hectare).cast("double")


def crop_cost_summary(
    spark: SparkSession, data_dir: str, crop: str | None = None
) -> DataFrame:
    """Sum each crop's budget by cost type and category, and scale it to the subsidized area.

    `matches_declared` checks the computed total against the manually entered one. `crop` is an
    optional case-insensitive filter; a crop without a budget returns no rows.
    """
    budgets = read_budgets(spark, data_dir)
    if crop is not None:
        budgets = budgets.filter(upper("crop") == crop.upper())

    def build_category_total(category: Column) -> Column:
        return struct(
            *alias_columns(
                categoria=category,
                cost=sum_item_costs_where("categoria", category).cast(COST_TYPE),
            )
        )

    category_names = array_sort(array_distinct(array_compact("rubros.categoria")))
    cost = col("cost_ha")
    income = col("income_ha")
    profit = col("profit_ha")
    return with_hectares(budgets, read_grants(spark, data_dir)).select(
        *alias_columns(
            cultivo=col("crop"),
            total_cost=cost.cast(COST_TYPE),
            direct_cost=sum_item_costs_where("tipo_costo", "DIRECTO").cast(COST_TYPE),
            indirect_cost=sum_item_costs_where("tipo_costo", "INDIRECTO").cast(
                COST_TYPE
            ),
            subsidizable_cost=sum_item_costs_where("subsidiable", True).cast(COST_TYPE),
            categories=F.filter(
                transform(category_names, build_category_total),
                lambda entry: entry["cost"] > 0,
            ),
            matches_declared=F.abs(cost - col("total_declarado")) < col("tolerancia"),
            income=income.cast(TOTAL),
            profit=profit.cast(COST_TYPE),
            benefit_cost_ratio=safe_divide(income, cost),
            return_pct=safe_percent(profit, cost),
            hectares=col("hectares"),
            area_cost=scale_by_hectares(cost),
        )
    )


def cost_item_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each budget item's per-hectare cost, budget share and cost over the subsidized area.

    `line` is the item's 1-based position in the crop's budget.
    """
    budgets = with_hectares(read_budgets(spark, data_dir), read_grants(spark, data_dir))
    items = budgets.select("*", posexplode("rubros").alias("index", "item"))
    cost = item_cost(col("item"))
    return items.select(
        "crop",
        (col("index") + 1).alias("line"),
        "item.concepto",
        "item.categoria",
        "item.tipo_costo",
        "item.subsidiable",
        *alias_columns(
            cost_per_hectare=cost.cast(COST_TYPE),
            pct_of_budget=safe_percent(cost, col("cost_ha")),
            area_cost=scale_by_hectares(cost),
        ),
    )
