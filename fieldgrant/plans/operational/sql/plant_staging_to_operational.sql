WITH $accepted,
loaded AS (
    SELECT id, a.cedula, is_new_recipient, name AS nombres_completos,
        coalesce(crop, 'CACAO') AS tipo_cultivo, round(precio_unitario, 2)::DECIMAL(12, 2) AS monto,
        hectareas, fecha_entrega::DATE AS fecha_entrega, anio, actas, contratista, entrega
    FROM accepted a JOIN stg_plantas USING (id)
    WHERE source = 'stg_plantas'
)
SELECT s.id, CASE WHEN loaded.id IS NULL THEN 'error' ELSE 'ok' END AS status, loaded.* EXCLUDE (id)
FROM stg_plantas s LEFT JOIN loaded ON loaded.id = s.id
WHERE NOT processed
