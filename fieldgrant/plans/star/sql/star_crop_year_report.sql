WITH $facts, $catalogue,
booked AS (
    SELECT program, attributes ->> 'nombre_cultivo' AS crop_name, year(fecha_entrega)::INT AS year,
        CASE WHEN program = 'SEMILLAS' THEN monto ELSE coalesce(monto, 0) END::DECIMAL(12, 2) AS value
    FROM facts JOIN catalogue USING (codigo)
)
SELECT program, crop_name, year,
    CASE WHEN grouping(year) = 1 THEN 'crop' ELSE 'year' END AS breakdown, count(*) AS grants,
    sum(value) AS amount, avg(value) AS mean_amount, min(value) AS min_amount, max(value) AS max_amount
FROM booked
GROUP BY GROUPING SETS ((program, crop_name), (program, year))
