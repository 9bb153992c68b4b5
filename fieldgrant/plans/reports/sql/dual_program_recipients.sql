WITH $grants,
totals AS (
    SELECT beneficiario_id, nombres_completos,
        count(*) FILTER (program = 'SEMILLAS') AS seed_grants,
        count(*) FILTER (program = 'FERTILIZANTES') AS fertilizer_grants,
        coalesce(sum(monto) FILTER (program = 'SEMILLAS'), 0) AS seed_amount,
        coalesce(sum(monto) FILTER (program = 'FERTILIZANTES'), 0) AS fertilizer_amount,
        seed_amount + fertilizer_amount AS amount, seed_grants + fertilizer_grants AS n
    FROM grants JOIN beneficiario r ON r.id = beneficiario_id
    GROUP BY beneficiario_id, nombres_completos
    HAVING seed_grants > 0 AND fertilizer_grants > 0
)
SELECT (row_number() OVER (ORDER BY amount DESC, beneficiario_id))::INT AS position,
    * EXCLUDE (n), $cents(amount, n) AS per_grant
FROM totals
QUALIFY position <= 20
