WITH $deliveries,
fields AS (
    SELECT source, processed, 'crop' AS field, crop AS value FROM deliveries
    UNION ALL SELECT source, processed, 'canton', canton FROM deliveries
    UNION ALL SELECT source, processed, 'association', association FROM deliveries
    UNION ALL SELECT 'stg_mecanizacion', processed, 'status', estado FROM stg_mecanizacion
)
SELECT source, field,
    (row_number() OVER (PARTITION BY source, field ORDER BY count(*) DESC, value))::INT AS position,
    value, count(*) AS row_count, count(*) FILTER (NOT processed) AS pending,
    100 * count(*) / (SELECT count(*) FROM deliveries d WHERE d.source = fields.source) AS pct
FROM fields
WHERE value IS NOT NULL
GROUP BY source, field, value
QUALIFY position <= 10
