WITH $grants
SELECT program, coalesce(tipo_cultivo, 'NO_ESPECIFICADO') AS crop,
    date_trunc('month', fecha_entrega)::DATE AS month, count(*) AS grants,
    coalesce(sum(monto), 0) AS amount, coalesce(sum(area), 0) AS hectares,
    max(created_at) AS last_loaded
FROM grants
WHERE fecha_entrega IS NOT NULL
GROUP BY ALL
