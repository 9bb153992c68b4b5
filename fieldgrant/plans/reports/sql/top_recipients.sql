WITH $grants,
scoped AS (
    SELECT program AS scope, * FROM grants
    UNION ALL SELECT 'combined', * FROM grants WHERE is_input
),
totals AS (
    SELECT scope, beneficiario_id, cedula, nombres_completos, telefono, count(*) AS grants,
        sum(monto) AS amount, string_agg(DISTINCT program, ', ' ORDER BY program) AS programs
    FROM scoped JOIN beneficiario r ON r.id = beneficiario_id
    GROUP BY ALL
)
SELECT scope,
    (row_number() OVER (PARTITION BY scope ORDER BY amount DESC NULLS LAST, beneficiario_id))::INT
        AS position,
    * EXCLUDE (scope, programs), $cents(amount, grants) AS per_grant, programs
FROM totals
QUALIFY position <= 10
