WITH $staples, $budgets,
lines AS (
    SELECT beneficiario_id, crop, program, count(*) AS grants, coalesce(sum(area), 0) AS hectares,
        sum(value) AS value
    FROM staples
    GROUP BY ALL
),
statements AS (
    SELECT beneficiario_id, cedula,
        list(struct_pack(crop, program, grants, hectares, value) ORDER BY crop, program) AS subsidies,
        sum(value) AS received, sum(hectares * coalesce(cost_ha, 0)) AS cost
    FROM lines JOIN beneficiario ON id = beneficiario_id LEFT JOIN budgets USING (crop)
    GROUP BY ALL
)
SELECT * REPLACE (cost::DOUBLE AS cost), (cost - received)::DOUBLE AS net_cost,
    CASE WHEN cost > 0 THEN 100 * received / cost ELSE 0 END AS reduction_pct
FROM statements
