SELECT coalesce($tidy(canton), 'NO ESPECIFICADO') AS canton, count(*) AS deliveries,
    count(DISTINCT $tidy(asociaciones)) AS associations, coalesce(sum(entrega), 0)::BIGINT AS plants,
    min(entrega) AS min_plants, max(entrega) AS max_plants, avg(entrega) AS mean_plants,
    coalesce(sum(hectareas), 0) AS hectares,
    100 * count(*) / sum(count(*)) OVER () AS pct_of_deliveries
FROM stg_plantas
WHERE processed
GROUP BY 1
