WITH $sheets,
cells AS (
    SELECT feed, id, anio, $int(value['EDAD']) AS edad,
        value[CASE feed WHEN 'MECANIZACION' THEN 'CÉDULA DE IDENTIDAD' ELSE 'CEDULA' END] AS cedula,
        value[CASE feed WHEN 'MECANIZACION' THEN 'HECTÁREAS BENEFICIADAS' ELSE 'HECTAREAS' END] AS area
    FROM sheets
    WHERE class = 'staged'
),
loaded AS (
    SELECT feed, coalesce($text(cedula), 'TEMP_' || id) AS cedula, $decimal(area, 10, 2) AS area,
        (edad <> 0 AND anio <> 0 AND anio::BIGINT - edad NOT BETWEEN 1 AND 9999) IS NOT TRUE AS ok
    FROM cells
)
SELECT program, count(ok) AS staged, count(*) FILTER (ok) AS grants,
    count(*) FILTER (NOT ok) AS failed, count(DISTINCT cedula) FILTER (ok) AS recipients,
    coalesce(sum(area) FILTER (ok), 0) AS hectares,
    coalesce(100 * grants / nullif(staged, 0), 0) AS success_pct, success_pct >= 80 AS passed
FROM (VALUES ('SEMILLAS'), ('FERTILIZANTES'), ('PLANTAS'), ('MECANIZACION'), ('TOTAL')) AS p (program)
LEFT JOIN loaded ON program IN (feed, 'TOTAL')
GROUP BY program
