WITH $deliveries,
ids AS (SELECT source, cedula FROM deliveries WHERE cedula <> 'None'),
sizes AS (
    SELECT source, count(cedula) AS n, count(DISTINCT cedula) AS d
    FROM sources LEFT JOIN ids USING (source)
    GROUP BY source
)
SELECT a.source AS source_a, b.source AS source_b, a.n AS rows_a, b.n AS rows_b,
    a.d AS ids_a, b.d AS ids_b,
    a.d + b.d - (SELECT count(DISTINCT cedula) FROM ids WHERE source IN (a.source, b.source))
        AS ids_in_both
FROM sizes a JOIN sizes b ON a.source < b.source
