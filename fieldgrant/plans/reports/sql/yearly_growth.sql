WITH $grants,
years AS (
    SELECT program, year(fecha_entrega)::INT AS year, count(*) AS grants,
        count(DISTINCT beneficiario_id) AS recipients, sum(monto) AS amount,
        lag(amount) OVER (PARTITION BY program ORDER BY year) AS previous_amount
    FROM grants
    WHERE is_input AND fecha_entrega IS NOT NULL
    GROUP BY program, year
)
SELECT * EXCLUDE (rise), $cents(100 * rise, previous_amount) AS growth_pct
FROM (SELECT *, amount - previous_amount AS rise FROM years)
