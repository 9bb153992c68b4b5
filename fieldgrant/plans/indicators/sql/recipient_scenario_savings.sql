WITH $scenarios
SELECT beneficiario_id, scenario, sum(area) AS hectares,
    sum(area * cost_ha)::DOUBLE AS cost_without, sum(area * new_total)::DOUBLE AS cost_with,
    cost_without - cost_with AS saving, 100 * saving / nullif(cost_without, 0) AS saving_pct
FROM grants JOIN scenarios ON crop = tipo_cultivo
WHERE program = 'SEMILLAS' AND area > 0
GROUP BY beneficiario_id, scenario
