WITH $staples, $budgets,
cells AS (
    SELECT crop, program, coalesce(sum(area), 0) AS area, coalesce(sum(monto), 0) AS amount
    FROM staples
    GROUP BY ALL
)
SELECT crop, sum(area) AS hectares, sum(amount) AS reduction,
    sum(area * coalesce(cost_ha, 0))::DOUBLE AS cost_without, cost_without - reduction AS cost_with,
    CASE WHEN cost_without > 0 THEN 100 * reduction / cost_without ELSE 0 END AS reduction_pct,
    list(struct_pack(program, amount) ORDER BY program) AS breakdown
FROM cells LEFT JOIN budgets USING (crop)
GROUP BY crop
