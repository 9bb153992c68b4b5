WITH $grants,
cantons AS (
    SELECT coalesce(nullif(trim(canton, ' '), ''), 'N/A') AS name, count(*) AS n,
        sum(count(*)) OVER () AS whole, count(DISTINCT beneficiario_id) FILTER (is_input) AS recipients,
        coalesce(sum(monto) FILTER (program = 'SEMILLAS'), 0) AS seed_amount,
        coalesce(sum(monto) FILTER (program = 'FERTILIZANTES'), 0) AS fertilizer_amount,
        coalesce(sum(area) FILTER (is_input), 0) AS hectares
    FROM grants JOIN beneficiario r ON r.id = beneficiario_id JOIN direccion d ON d.id = direccion_id
    GROUP BY name
)
SELECT name AS canton, n AS grants, $cents(100 * n, whole)::DECIMAL(5, 2) AS pct_of_grants,
    recipients, seed_amount, fertilizer_amount, hectares,
    (row_number() OVER (ORDER BY seed_amount + fertilizer_amount DESC, name))::INT AS position
FROM cantons
