-- Without direccion_id, which is generated for new addresses.
WITH $deliveries,
mentions AS (
    SELECT canton, parroquia, hamlet, x, y, NULL AS stored_id FROM deliveries WHERE NOT processed
    UNION ALL
    SELECT canton, parroquia, recinto_comuna_sector, coordenada_x, coordenada_y, id FROM direccion
)
SELECT $text(canton) AS canton, $text(parroquia) AS parroquia, $text(hamlet) AS hamlet,
    $decimal(x, 15, 2) AS x, $decimal(y, 15, 2) AS y,
    count(*) FILTER (stored_id IS NULL) AS staged_rows, min(stored_id) AS stored_id
FROM mentions
GROUP BY 1, 2, 3, 4, 5
HAVING staged_rows > 0
