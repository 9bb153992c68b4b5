WITH $accepted,
loaded AS (
    SELECT id, a.cedula, is_new_recipient, name AS nombres_completos,
        coalesce(crop, 'NO_ESPECIFICADO') AS tipo_cultivo, inversion AS monto,
        hectareas_beneficiadas AS hectareas, NULL::DATE AS fecha_entrega, anio, estado, cu_ha,
        $double(coord_x) AS x, $double(coord_y) AS y
    FROM accepted a JOIN stg_mecanizacion USING (id)
    WHERE source = 'stg_mecanizacion'
)
SELECT s.id, CASE WHEN loaded.id IS NULL THEN 'error' ELSE 'ok' END AS status, loaded.* EXCLUDE (id)
FROM stg_mecanizacion s LEFT JOIN loaded ON loaded.id = s.id
WHERE NOT processed
