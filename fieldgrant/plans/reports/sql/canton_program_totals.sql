WITH $grants,
cells AS (
    SELECT coalesce(nullif(trim(canton, ' '), ''), 'N/A') AS canton, program, count(*) AS grants,
        count(DISTINCT beneficiario_id) AS recipients, sum(monto) AS amount, count(monto) AS priced
    FROM grants JOIN beneficiario r ON r.id = beneficiario_id JOIN direccion d ON d.id = direccion_id
    GROUP BY 1, 2
)
SELECT * EXCLUDE (priced), $cents(amount, priced) AS mean_amount FROM cells
