WITH $scenarios
SELECT crop, scenario, cost_ha::DOUBLE AS base_total, direct_saving::DOUBLE AS direct_saving,
    new_total::DOUBLE AS new_total, (cost_ha - new_total)::DOUBLE AS saving_ha,
    100 * saving_ha / nullif(cost_ha, 0) AS saving_pct,
    100 * (income - cost_ha) / nullif(income, 0) AS margin_without_pct,
    100 * (income - new_total) / nullif(income, 0) AS margin_with_pct,
    hectares, saving_ha * hectares AS total_saving
FROM scenarios
