WITH $balances,
rankings AS (
    SELECT 'saving' AS ranking,
        row_number() OVER (ORDER BY covered DESC, received DESC, beneficiario_id) AS position, *
    FROM balances
    UNION ALL
    SELECT 'grants',
        row_number() OVER (ORDER BY grants DESC, covered DESC, received DESC, beneficiario_id), *
    FROM balances
)
SELECT * EXCLUDE (covered) REPLACE (position::INT AS position), cost - received AS net_cost,
    100 * received / cost AS saving_pct
FROM rankings
WHERE position <= 5
