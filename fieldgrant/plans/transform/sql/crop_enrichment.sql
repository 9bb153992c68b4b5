WITH $deliveries, $catalogue
SELECT source, id, upper($text(crop)) AS codigo_cultivo,
    attributes ->> 'nombre_cientifico' AS nombre_cientifico,
    attributes ->> 'familia_botanica' AS familia_botanica, attributes ->> 'tipo_ciclo' AS tipo_ciclo,
    CASE WHEN codigo IS NULL AND codigo_cultivo IS NOT NULL THEN 'NO_CLASIFICADO'
        ELSE attributes ->> 'clasificacion_economica' END AS clasificacion_economica,
    attributes ->> 'uso_principal' AS uso_principal
FROM deliveries
LEFT JOIN catalogue ON codigo = upper($text(crop))
WHERE source IN ('stg_semilla', 'stg_fertilizante')
