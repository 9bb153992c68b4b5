WITH $staples,
growers AS (SELECT count(DISTINCT program) AS used FROM staples GROUP BY beneficiario_id)
SELECT programs, count(used) AS recipients
FROM (VALUES (1), (2), (3)) AS n (programs) LEFT JOIN growers ON used = programs
GROUP BY programs
