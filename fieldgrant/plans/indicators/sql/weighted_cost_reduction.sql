WITH $staples, $budgets,
growers AS (
    SELECT sum(area) AS a, sum(area * cost_ha) AS c, sum(area * (income - cost_ha)) AS p,
        sum(CASE WHEN is_input THEN value WHEN program = 'MECANIZACION' THEN area * rate ELSE 0 END)
            AS v
    FROM staples JOIN budgets USING (crop)
    WHERE area > 0 AND beneficiario_id IN (SELECT id FROM beneficiario)
    GROUP BY beneficiario_id
    HAVING v > 0 AND c > 0
)
SELECT count(*) AS recipients, coalesce(sum(a), 0) AS hectares, coalesce(sum(v), 0) AS amount,
    coalesce(sum(c), 0)::DOUBLE AS cost, coalesce(sum(p), 0)::DOUBLE AS profit_without,
    profit_without + amount AS profit_with,
    coalesce(sum(100 * v / c * a * v) / sum(a::DOUBLE * v), 0) AS weighted_pct,
    coalesce(100 * sum(v) / sum(c), 0) AS simple_pct,
    CASE WHEN profit_without > 0 THEN 100 * amount / profit_without ELSE 0 END AS increase_pct,
    CASE WHEN weighted_pct > 20 THEN 'EXCELENTE' WHEN weighted_pct > 10 THEN 'BUENO'
        ELSE 'MODERADO' END AS impact
FROM growers
