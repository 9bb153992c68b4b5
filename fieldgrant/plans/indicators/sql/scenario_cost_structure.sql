WITH $scenarios
SELECT crop, scenario, direct_ha::DOUBLE AS direct_without, new_total / 1.205 AS direct_with,
    (SELECT coalesce(sum(cost), 0) FROM items i WHERE i.crop = s.crop AND tipo_costo = 'INDIRECTO')
        ::DOUBLE AS indirect_without,
    new_total - direct_with AS indirect_with, (income - cost_ha)::DOUBLE AS profit_without,
    (income - new_total)::DOUBLE AS profit_with,
    (profit_with - profit_without) * hectares AS added_profit
FROM scenarios s
