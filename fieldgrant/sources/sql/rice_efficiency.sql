-- rice_efficiency: the rice programs together, with and without mechanization.
$rice_programs, $budgets,
rice_totals AS (
    SELECT scenario, sum(deliveries)::BIGINT AS deliveries, sum(investment) AS investment,
        sum(saving) AS saving, (FROM rice_area) AS rice_hectares,
        (SELECT income - cost_ha FROM budgets WHERE crop = 'ARROZ')::DOUBLE AS profit_without_ha
    FROM (VALUES ('with_mechanization'), ('without_mechanization')) AS s (scenario)
    JOIN rice_programs ON scenario = 'with_mechanization' OR program <> 'MECANIZACION'
    GROUP BY scenario
),
rice_efficiency AS (
    SELECT scenario, deliveries, investment, saving, saving / nullif(investment, 0) AS efficiency,
        CASE
            WHEN efficiency >= 0.8 THEN 'EXCELENTE' WHEN efficiency >= 0.5 THEN 'BUENA'
            WHEN efficiency >= 0.3 THEN 'REGULAR' WHEN efficiency < 0.3 THEN 'DEFICIENTE'
        END AS grade,
        rice_hectares, profit_without_ha,
        profit_without_ha + saving / nullif(rice_hectares, 0) AS profit_with_ha,
        100 * saving / nullif(rice_hectares, 0) / nullif(profit_without_ha, 0) AS improvement_pct
    FROM rice_totals
)
