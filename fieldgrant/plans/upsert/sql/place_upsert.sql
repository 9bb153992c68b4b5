WITH $deliveries,
mentions AS (
    SELECT source, id, canton, parroquia, hamlet, x, y FROM deliveries WHERE NOT processed
    UNION ALL
    SELECT 'direccion', * FROM direccion
),
offers AS (
    SELECT source, $double(x) AS x, $double(y) AS y,
        concat($tidy(canton), '|', $tidy(parroquia), '|', $tidy(hamlet)) AS place_key
    FROM mentions
    WHERE $tidy(canton) IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY source, place_key)
)
SELECT place_key,
    coalesce(CASE WHEN s.source IS NULL THEN d.x ELSE s.x END, f.x) AS x,
    coalesce(CASE WHEN s.source IS NULL THEN d.y ELSE s.y END, f.y) AS y,
    coalesce(d.source, s.source, f.source) AS created_by
FROM (FROM offers WHERE source = 'direccion') d
FULL JOIN (FROM offers WHERE source = 'stg_semilla') s USING (place_key)
FULL JOIN (FROM offers WHERE source = 'stg_fertilizante') f USING (place_key)
