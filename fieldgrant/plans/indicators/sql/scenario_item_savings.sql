WITH $scenarios
SELECT crop, scenario, line, concepto, categoria, share::DOUBLE AS paid_share,
    (cost * share)::DOUBLE AS saving_ha, (cost - cost * share)::DOUBLE AS remaining_ha,
    saving_ha * hectares AS public_cost
FROM scenarios JOIN items USING (crop) JOIN shares USING (scenario, categoria)
WHERE subsidiable
