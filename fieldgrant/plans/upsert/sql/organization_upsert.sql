WITH mentions (nombre, is_incoming) AS (
    SELECT $tidy(asociacion), false FROM beneficiario_asociacion
    UNION ALL SELECT $tidy(organizacion), true FROM stg_semilla WHERE NOT processed
    UNION ALL SELECT $tidy(asociaciones), true FROM stg_fertilizante WHERE NOT processed
)
SELECT nombre,
    CASE
        WHEN nombre LIKE '%ASOC%' THEN 'ASOCIACION' WHEN nombre LIKE '%COOP%' THEN 'COOPERATIVA'
        WHEN nombre LIKE '%JUNTA%' THEN 'JUNTA' WHEN nombre LIKE '%CENTRO%' THEN 'CENTRO'
        WHEN nombre LIKE '%GRUPO%' THEN 'GRUPO' ELSE 'OTRO'
    END AS tipo_organizacion,
    CASE WHEN bool_and(is_incoming) THEN 'inserted' WHEN bool_or(is_incoming) THEN 'updated'
        ELSE 'unchanged' END AS action,
    count(*) FILTER (is_incoming) AS incoming_rows
FROM mentions
WHERE nombre IS NOT NULL
GROUP BY nombre
