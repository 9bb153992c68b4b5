WITH $staples
SELECT coalesce(crop, 'all') AS crop, coalesce(program, 'all') AS program, count(*) AS grants,
    coalesce(sum(area), 0) AS hectares, coalesce(sum(monto), 0) AS amount,
    100 * hectares / nullif((SELECT sum(area) FROM staples), 0) AS pct_of_hectares
FROM staples s
GROUP BY GROUPING SETS ((s.crop), (s.program), ())
HAVING count(*) > 0
