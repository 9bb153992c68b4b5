WITH $deliveries
SELECT source,
    CASE
        WHEN regexp_matches(message, 'coordinate|latitud|longitud') THEN 'Coordinate Validation'
        WHEN regexp_matches(message, 'c[eé]dula') THEN 'Cédula Validation'
        WHEN regexp_matches(message, 'fecha|date') THEN 'Date Validation'
        WHEN regexp_matches(message, 'missing|required') THEN 'Missing Required Fields'
        WHEN regexp_matches(message, 'format|tipo') THEN 'Format/Type Validation'
        ELSE 'Other Validation'
    END AS category,
    count(*) AS errors, min(id) AS first_id
FROM (SELECT *, lower(error_message) AS message FROM deliveries)
WHERE message IS NOT NULL
GROUP BY ALL
