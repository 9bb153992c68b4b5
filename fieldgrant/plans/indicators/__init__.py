"""Economic indicators: production costs, subsidy savings and alternative subsidy scenarios."""

from fieldgrant.plans.indicators.budgets import cost_item_breakdown, crop_cost_summary
from fieldgrant.plans.indicators.crops import (
    crop_cost_reduction,
    crop_program_options,
    crop_program_subsidies,
    staple_subsidy_totals,
)
from fieldgrant.plans.indicators.growers import (
    grower_saving_overview,
    programs_per_recipient,
    recipient_saving_detail,
    subsidy_reach_summary,
    top_savers,
    weighted_cost_reduction,
)
from fieldgrant.plans.indicators.rice import (
    costliest_rice_deliveries,
    rice_chart_series,
    rice_executive_summary,
    rice_investment_efficiency,
    rice_program_savings,
)
from fieldgrant.plans.indicators.scenarios import (
    recipient_scenario_savings,
    scenario_cost_structure,
    scenario_item_savings,
    subsidy_scenarios,
)

__all__ = [
    "weighted_cost_reduction",
    "subsidy_reach_summary",
    "programs_per_recipient",
    "top_savers",
    "grower_saving_overview",
    "recipient_saving_detail",
    "crop_program_options",
    "crop_program_subsidies",
    "crop_cost_reduction",
    "staple_subsidy_totals",
    "rice_program_savings",
    "rice_chart_series",
    "rice_investment_efficiency",
    "rice_executive_summary",
    "costliest_rice_deliveries",
    "crop_cost_summary",
    "cost_item_breakdown",
    "subsidy_scenarios",
    "scenario_cost_structure",
    "scenario_item_savings",
    "recipient_scenario_savings",
]
