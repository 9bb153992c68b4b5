-- Without cultivo_key.
WITH $deliveries, $catalogue,
delivered AS (
    SELECT upper($text(crop)) AS codigo_cultivo, false AS in_catalog, $text(crop) AS nombre_cultivo,
        'NO_CLASIFICADO' AS clasificacion_economica
    FROM deliveries
    WHERE source IN ('stg_semilla', 'stg_fertilizante') AND codigo_cultivo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_cultivo ORDER BY precedence, id) = 1
)
SELECT codigo AS codigo_cultivo, true AS in_catalog, unnest(from_json(attributes, '{
    "nombre_cultivo": "TEXT", "nombre_cientifico": "TEXT", "familia_botanica": "TEXT",
    "genero": "TEXT", "tipo_ciclo": "TEXT", "duracion_ciclo_dias": "INT", "estacionalidad": "TEXT",
    "clasificacion_economica": "TEXT", "uso_principal": "TEXT", "tipo_clima": "TEXT",
    "requerimiento_agua": "TEXT", "tipo_suelo_preferido": "TEXT",
    "epoca_siembra_principal": "TEXT", "epoca_cosecha_principal": "TEXT"}'))
FROM catalogue
UNION ALL BY NAME
FROM delivered WHERE codigo_cultivo NOT IN (SELECT codigo FROM catalogue)
