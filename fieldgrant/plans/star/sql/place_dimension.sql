-- Without ubicacion_key.
WITH $places
SELECT id AS ubicacion_id, coalesce(provincia, 'NO ESPECIFICADO') AS provincia, canton,
    coalesce(parroquia, canton) AS parroquia, recinto_comuna_sector AS comunidad,
    coalesce(zona, 'RURAL') AS zona, coalesce(region, 'NO ESPECIFICADO') AS region,
    CASE WHEN abs($double(coordenada_y)) <= 90 THEN $double(coordenada_y) END AS latitud,
    CASE WHEN abs($double(coordenada_x)) <= 180 THEN $double(coordenada_x) END AS longitud
FROM places
