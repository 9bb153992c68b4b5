WITH $accepted,
loaded AS (
    SELECT id, a.cedula, is_new_recipient, name AS nombres_completos,
        coalesce(crop, 'NO_ESPECIFICADO') AS tipo_cultivo, precio_unitario::DECIMAL(12, 2) AS monto,
        hectarias_beneficiadas AS hectareas, fecha_entrega, anio, numero_acta, variedad, entrega
    FROM accepted a JOIN stg_semilla USING (id)
    WHERE source = 'stg_semilla'
)
SELECT s.id, CASE WHEN loaded.id IS NULL THEN 'error' ELSE 'ok' END AS status, loaded.* EXCLUDE (id)
FROM stg_semilla s LEFT JOIN loaded ON loaded.id = s.id
WHERE NOT processed
