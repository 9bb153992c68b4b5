WITH $grants,
totals AS (
    SELECT program, beneficiario_id, nombres_completos, count(*) AS grants, sum(monto) AS amount,
        count(monto) AS priced
    FROM grants JOIN beneficiario r ON r.id = beneficiario_id
    GROUP BY ALL
)
SELECT * EXCLUDE (priced), $cents(amount, priced) AS mean_amount FROM totals
