-- Without the three dimension keys.
WITH $facts
SELECT id AS beneficio_id, cedula, direccion_id, provincia, organizacion, codigo AS codigo_cultivo,
    area AS hectarias_sembradas, monto AS valor_monetario, fecha_entrega AS fecha_beneficio,
    year(fecha_entrega) AS anio, month(fecha_entrega) AS mes, quarter(fecha_entrega) AS trimestre
FROM facts
WHERE program = 'SEMILLAS'
