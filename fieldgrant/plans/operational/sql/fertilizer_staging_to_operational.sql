WITH $accepted,
loaded AS (
    SELECT id, a.cedula, is_new_recipient, name AS nombres_completos,
        coalesce(crop, 'NO_ESPECIFICADO') AS tipo_cultivo, precio_kit::DECIMAL(12, 2) AS monto,
        hectareas, fecha_entrega, anio, lugar_entrega,
        list_sum([0, fertilizante_nitrogenado, npk_elementos_menores, organico_foliar])::BIGINT
            AS total_units
    FROM accepted a JOIN stg_fertilizante USING (id)
    WHERE source = 'stg_fertilizante'
)
SELECT s.id, CASE WHEN loaded.id IS NULL THEN 'error' ELSE 'ok' END AS status, loaded.* EXCLUDE (id)
FROM stg_fertilizante s LEFT JOIN loaded ON loaded.id = s.id
WHERE NOT processed
