WITH $grants,
programs AS (
    SELECT program, false AS is_total, count(*) AS grants,
        count(DISTINCT beneficiario_id) AS recipients, sum(monto) AS amount
    FROM grants
    GROUP BY program
),
lines AS (
    FROM programs
    UNION ALL
    SELECT 'TOTAL', true, coalesce(sum(grants), 0)::BIGINT, coalesce(sum(recipients), 0)::BIGINT,
        sum(amount)
    FROM programs
)
SELECT *, $cents(amount, grants) AS per_grant, $cents(amount, recipients) AS per_recipient FROM lines
