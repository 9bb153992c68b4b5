"""Savings under alternative subsidy scenarios, per hectare, per budget item and per recipient."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    create_map,
    lit,
    posexplode,
    try_element_at,
    when,
)

from fieldgrant.functions.numbers import safe_percent, total
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.reshape import explode_named_rows, alias_columns
from fieldgrant.plans.indicators.budgets import (
    sum_item_costs_where,
    item_cost,
    scale_by_hectares,
    read_budgets,
    with_hectares,
)
from fieldgrant.programs import MAIZE, RICE, SEEDS
from fieldgrant.sources.store import read_grants

# Administration (10%), finance (5.5%) and land rent (5%), as a share of the direct costs.
INDIRECT_RATE = 0.205


@dataclass(frozen=True)
class Scenario:
    """A subsidy configuration to simulate."""

    name: str
    shares: Mapping[str, float]
    """Fraction of each subsidizable item's cost that is covered, keyed by cost category."""
    crops: tuple[str, ...] = (RICE, MAIZE)


SCENARIOS = (
    Scenario("solo_semillas", {"SEMILLA": 1.0}),
    Scenario("semillas_fertilizantes", {"SEMILLA": 1.0, "FERTILIZANTE": 0.5}),
    Scenario(
        "programa_completo", {"SEMILLA": 1.0, "FERTILIZANTE": 0.7, "FITOSANITARIO": 0.5}
    ),
    Scenario("solo_fertilizantes", {"FERTILIZANTE": 1.0}, crops=(MAIZE,)),
)


def _subsidized_share(item: Column) -> Column:
    share = when(item["subsidiable"], try_element_at("shares", item["categoria"]))
    return fill_null(share, 0.0)


def compute_scenario_costs(
    budgets: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Return one row per budget and applicable `scenario`, with `direct_saving` and `new_total`.

    Indirect costs are proportional to direct costs, so a subsidy reduces both.
    """
    scenario_cols = {
        scenario.name: {
            "shares": create_map(
                *(lit(part) for pair in scenario.shares.items() for part in pair)
            ),
            "applies": col("crop").isin(*scenario.crops),
        }
        for scenario in scenarios
    }
    saving = aggregate(
        "rubros",
        lit(0.0),
        lambda acc, item: acc + item_cost(item) * _subsidized_share(item),
    )
    net_direct_cost = sum_item_costs_where("tipo_costo", "DIRECTO") - col(
        "direct_saving"
    )
    return (
        budgets.select("*", explode_named_rows("scenario", scenario_cols))
        .filter("applies")
        .withColumn("direct_saving", saving)
        .withColumn("new_total", net_direct_cost * (1 + INDIRECT_RATE))
    )


def _seed_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_grants(spark, data_dir).filter(col("program") == SEEDS.tag)


def subsidy_scenarios(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compute each scenario's per-hectare cost and scale the saving to the seed grant area."""
    scenario_costs = compute_scenario_costs(read_budgets(spark, data_dir), scenarios)
    base_cost = col("cost_ha").cast("double")
    new_cost = col("new_total")
    income = col("income_ha")
    return with_hectares(scenario_costs, _seed_grants(spark, data_dir)).select(
        "crop",
        "scenario",
        *alias_columns(
            base_total=base_cost,
            direct_saving=col("direct_saving"),
            new_total=new_cost,
            saving_ha=base_cost - new_cost,
            saving_pct=safe_percent(base_cost - new_cost, base_cost),
            margin_without_pct=safe_percent(col("profit_ha"), income),
            margin_with_pct=safe_percent(income - new_cost, income),
            hectares=col("hectares"),
            total_saving=scale_by_hectares(base_cost - new_cost),
        ),
    )


def scenario_cost_structure(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compare per-hectare direct cost, indirect cost and profit with and without each scenario.

    `added_profit` is the profit increase over the total seed grant area.
    """
    scenario_costs = compute_scenario_costs(read_budgets(spark, data_dir), scenarios)
    direct, indirect = (
        sum_item_costs_where("tipo_costo", cost_type)
        for cost_type in ("DIRECTO", "INDIRECTO")
    )
    net_direct_cost = direct - col("direct_saving")
    return with_hectares(scenario_costs, _seed_grants(spark, data_dir)).select(
        "crop",
        "scenario",
        *alias_columns(
            direct_without=direct.cast("double"),
            direct_with=net_direct_cost,
            indirect_without=indirect.cast("double"),
            indirect_with=net_direct_cost * INDIRECT_RATE,
            profit_without=col("profit_ha").cast("double"),
            profit_with=col("income_ha") - col("new_total"),
            added_profit=scale_by_hectares(col("cost_ha") - col("new_total")),
        ),
    )


def scenario_item_savings(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """List the budget items that each scenario subsidizes, with their cost to the state.

    `public_cost` is the item's subsidy over the total seed grant area.
    """
    scenario_costs = compute_scenario_costs(read_budgets(spark, data_dir), scenarios)
    items = with_hectares(scenario_costs, _seed_grants(spark, data_dir)).select(
        "*", posexplode("rubros").alias("index", "item")
    )
    cost = item_cost(col("item"))
    share = _subsidized_share(col("item"))
    return items.filter(share > 0).select(
        "crop",
        "scenario",
        (col("index") + 1).alias("line"),
        "item.concepto",
        "item.categoria",
        *alias_columns(
            paid_share=share,
            saving_ha=cost * share,
            remaining_ha=cost * (1 - share),
            public_cost=scale_by_hectares(cost * share),
        ),
    )


def recipient_scenario_savings(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Estimate each seed recipient's savings under each scenario that covers their crops.

    Grants are pre-aggregated by recipient and crop before the join fans them out per scenario.
    """
    crops = sorted({crop for scenario in scenarios for crop in scenario.crops})
    area = col("hectareas_beneficiadas")
    grants = _seed_grants(spark, data_dir).filter(
        col("tipo_cultivo").isin(crops) & (area > 0)
    )
    recipient_areas = grants.groupBy(
        "beneficiario_id", col("tipo_cultivo").alias("crop")
    ).agg(F.sum(area).alias("hectares"))
    scenario_costs = compute_scenario_costs(read_budgets(spark, data_dir), scenarios)
    rates = scenario_costs.select("crop", "scenario", "cost_ha", "new_total")
    base_cost = F.sum(scale_by_hectares(col("cost_ha")))
    new_cost = F.sum(scale_by_hectares(col("new_total")))
    return (
        skew_join(recipient_areas, rates, "crop", "inner", spread_by="beneficiario_id")
        .groupBy("beneficiario_id", "scenario")
        .agg(
            *alias_columns(
                hectares=total("hectares"),
                cost_without=base_cost,
                cost_with=new_cost,
                saving=base_cost - new_cost,
                saving_pct=safe_percent(base_cost - new_cost, base_cost),
            )
        )
    )
