-- deliveries: the four staging tables, as staged, under common column names.
deliveries AS (
    SELECT 'stg_semilla' AS source, 1 AS precedence, id, processed, error_message, cedula,
        nombres_apellidos AS name, NULL AS composed_name, telefono, genero, edad, anio,
        organizacion AS association, canton, parroquia, localidad AS hamlet,
        coordenada_x AS x, coordenada_y AS y, cultivo AS crop, hectarias_beneficiadas AS area
    FROM stg_semilla
    UNION ALL
    SELECT 'stg_fertilizante', 2, id, processed, error_message, cedula, nombres_apellidos, NULL,
        telefono, genero, edad, anio, asociaciones, canton, parroquia, recinto, coord_x, coord_y,
        cultivo, hectareas
    FROM stg_fertilizante
    UNION ALL
    SELECT 'stg_plantas', 3, id, processed, error_message, cedula, nombres_completos,
        $text(nombres) || ' ' || $text(apellidos), telefono, genero, edad, anio, asociaciones,
        canton, parroquia, recinto_comuna_sector, coord_x::TEXT, coord_y::TEXT, cultivo_1, hectareas
    FROM stg_plantas
    UNION ALL
    SELECT 'stg_mecanizacion', 4, id, processed, error_message, cedula, nombres_apellidos, NULL,
        telefono, genero, edad, anio, agrupacion, canton, NULL, recinto, coord_x, coord_y,
        cultivo, hectareas_beneficiadas
    FROM stg_mecanizacion
),
sources (source) AS (
    VALUES ('stg_semilla'), ('stg_fertilizante'), ('stg_plantas'), ('stg_mecanizacion')
)
