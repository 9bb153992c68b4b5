WITH $grants,
programs AS (
    SELECT program, count(*) AS grants, count(DISTINCT beneficiario_id) AS recipients,
        sum(monto) AS amount, min(monto) AS min_amount, max(monto) AS max_amount,
        count(monto) AS priced, stddev_samp(monto) AS stddev_amount,
        quantile_cont(monto::DOUBLE, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS q
    FROM grants
    GROUP BY program
)
SELECT program, grants, recipients, amount, min_amount, max_amount,
    $cents(amount, priced) AS mean_amount, stddev_amount,
    q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90, q[6] AS p95, q[7] AS p99
FROM programs
