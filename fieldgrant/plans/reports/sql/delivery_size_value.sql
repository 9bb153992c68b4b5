WITH sized AS (
    SELECT 'stg_semilla' AS source, processed, entrega, precio_unitario::DECIMAL(20, 3) AS price
    FROM stg_semilla
    UNION ALL SELECT 'stg_plantas', processed, entrega, precio_unitario FROM stg_plantas
)
SELECT source,
    (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, entrega))::INT AS position,
    entrega, count(*) AS deliveries, sum(entrega)::BIGINT AS units, sum(price * entrega) AS cost,
    avg(price * entrega) AS mean_cost, cost / nullif(units, 0) AS cost_per_unit
FROM sized
WHERE processed AND entrega IS NOT NULL
GROUP BY source, entrega
QUALIFY position <= 10
