WITH $grants, $budgets,
categories AS (
    SELECT crop, categoria, sum(cost) AS cost
    FROM items
    WHERE categoria IS NOT NULL
    GROUP BY ALL
    HAVING sum(cost) > 0
),
scaled AS (
    SELECT *, (SELECT coalesce(sum(area), 0) FROM grants WHERE tipo_cultivo = crop) AS hectares
    FROM budgets
)
SELECT crop AS cultivo, cost_ha AS total_cost, direct_ha AS direct_cost,
    (SELECT coalesce(sum(cost), 0) FROM items i WHERE i.crop = b.crop AND tipo_costo = 'INDIRECTO')
        AS indirect_cost,
    (SELECT coalesce(sum(cost), 0) FROM items i WHERE i.crop = b.crop AND subsidiable)
        AS subsidizable_cost,
    (SELECT coalesce(list(struct_pack(categoria, cost) ORDER BY categoria), [])
        FROM categories c WHERE c.crop = b.crop) AS categories,
    abs(cost_ha - total_declarado) < tolerancia AS matches_declared,
    income::DECIMAL(38, 2) AS income, income - cost_ha AS profit,
    income / nullif(cost_ha, 0) AS benefit_cost_ratio,
    100 * profit / nullif(cost_ha, 0) AS return_pct, hectares, (hectares * cost_ha)::DOUBLE AS area_cost
FROM scaled b
