SELECT
    CASE WHEN age < 18 THEN 'MENOR' WHEN age <= 30 THEN 'JOVEN' WHEN age <= 50 THEN 'ADULTO'
        WHEN age <= 65 THEN 'ADULTO MAYOR' WHEN age > 65 THEN 'TERCERA EDAD' ELSE 'DESCONOCIDO'
    END AS age_band,
    CASE WHEN farm < 1 THEN 'MICRO (< 1 ha)' WHEN farm <= 5 THEN 'PEQUEÑO (1-5 ha)'
        WHEN farm <= 10 THEN 'MEDIANO (5-10 ha)' WHEN farm > 10 THEN 'GRANDE (> 10 ha)'
        ELSE 'NO ESPECIFICADO'
    END AS farm_band,
    count(DISTINCT r.id) AS persons, count(DISTINCT beneficiario_id) AS recipients,
    count(g.id) AS grants, coalesce(sum(monto), 0) AS amount
FROM (SELECT id, 2025 - year(fecha_nacimiento) AS age, hectarias_totales AS farm FROM beneficiario) r
LEFT JOIN beneficio g ON g.beneficiario_id = r.id
GROUP BY ALL
