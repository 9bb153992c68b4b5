WITH $grants
SELECT program, count(*) AS grants, count(area) AS grants_with_area, sum(area) AS hectares,
    avg(area) AS mean_hectares, min(area) AS min_hectares, max(area) AS max_hectares,
    sum(monto) / nullif(sum(area), 0) AS amount_per_hectare
FROM grants
GROUP BY program
