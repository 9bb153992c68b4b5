WITH $facts
SELECT id AS beneficio_id, CASE WHEN created_at < '2024-01-01' THEN 1 ELSE 2 END AS load_run,
    cedula, direccion_id, organizacion, codigo AS codigo_cultivo,
    coalesce(area, 0)::DECIMAL(10, 2) AS hectarias_sembradas,
    coalesce(monto, 0)::DECIMAL(12, 2) AS valor_monetario,
    fecha_entrega AS fecha_beneficio, isodow(fecha_entrega)::INT AS dia_semana,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][dia_semana]
        AS nombre_dia,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(fecha_entrega)] AS nombre_mes
FROM facts
WHERE program = 'FERTILIZANTES'
