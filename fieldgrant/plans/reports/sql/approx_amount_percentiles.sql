-- Without approx_amount.
WITH $grants
SELECT program, coalesce(tipo_cultivo, 'NO_ESPECIFICADO') AS crop,
    unnest([10, 25, 50, 75, 90, 95, 99]) AS percentile, count(*) AS n
FROM grants
WHERE monto IS NOT NULL
GROUP BY program, crop
