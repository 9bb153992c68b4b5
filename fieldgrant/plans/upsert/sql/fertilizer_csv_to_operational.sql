WITH $fertilizer_export, $catalogue,
stg_fertilizante AS (
    SELECT *, false AS processed, organizacion AS asociaciones, localidad AS recinto,
        tipo_cultivo AS cultivo, coordenada_x AS coord_x, coordenada_y AS coord_y
    FROM fertilizer_export
),
$clean_fertilizer,
judged AS (
    SELECT c.*, hectarias_totales, hectarias_beneficiadas, cantidad_sacos, precio_unitario,
        costo_total, anio, [
            CASE WHEN $trim(text) NOT IN ('', 'nan', 'NaN', 'None') THEN $trim(text) END
            FOR text IN [numero_acta, responsable_agencia, sucursal, observacion]
        ] AS paperwork
    FROM clean_fertilizer c JOIN fertilizer_export USING (id)
),
$lenient_verdicts,
verdicts AS (
    SELECT *, len(errors) = 0 AS es_valido, es_valido AND nombres_apellidos IS NOT NULL AS loaded
    FROM lenient_verdicts
)
SELECT id, paperwork[1] AS numero_acta, asociaciones AS organizacion, nombres_apellidos, cedula,
    telefono, genero, edad, coord_x AS coordenada_x, coord_y AS coordenada_y, canton, parroquia,
    recinto AS localidad, hectarias_totales, hectarias_beneficiadas, cultivo AS tipo_cultivo,
    cantidad_sacos, precio_unitario, costo_total, paperwork[2] AS responsable_agencia,
    paperwork[3] AS sucursal, fecha_entrega, anio, paperwork[4] AS observacion, cedula_corregida,
    es_valido, errors, loaded,
    CASE WHEN loaded THEN
        min(id) OVER (PARTITION BY loaded, coalesce(cedula_corregida, nombres_apellidos))
    END AS person_first_id,
    CASE WHEN NOT loaded THEN NULL WHEN codigo IS NULL AND cultivo IS NOT NULL THEN 'NO_CLASIFICADO'
        ELSE attributes ->> 'clasificacion_economica' END AS clasificacion_economica
FROM verdicts
LEFT JOIN catalogue ON codigo = cultivo
