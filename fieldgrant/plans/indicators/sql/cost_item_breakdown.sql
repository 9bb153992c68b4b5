WITH $grants, $budgets
SELECT crop, line, concepto, categoria, tipo_costo, subsidiable,
    cost::DECIMAL(38, 4) AS cost_per_hectare, 100 * cost / nullif(cost_ha, 0) AS pct_of_budget,
    cost::DOUBLE * (SELECT coalesce(sum(area), 0) FROM grants WHERE tipo_cultivo = crop) AS area_cost
FROM items JOIN budgets USING (crop)
