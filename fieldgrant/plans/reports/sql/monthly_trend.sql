WITH $grants,
months AS (
    SELECT program, strftime(fecha_entrega, '%Y-%m') AS month, count(*) AS grants,
        count(DISTINCT beneficiario_id) AS recipients, sum(monto) AS amount, count(monto) AS priced
    FROM grants
    WHERE is_input
    GROUP BY ALL
)
SELECT * EXCLUDE (priced), $cents(amount, priced) AS mean_amount FROM months
