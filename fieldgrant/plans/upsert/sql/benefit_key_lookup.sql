WITH persons AS MATERIALIZED (
    SELECT id, $tidy(cedula) AS cedula, $tidy(nombres_completos) AS name FROM beneficiario
),
addresses AS MATERIALIZED (
    SELECT id, $tidy(canton) AS canton, $tidy(parroquia) AS parish,
        $tidy(recinto_comuna_sector) AS hamlet
    FROM direccion
),
batch AS MATERIALIZED (
    SELECT id, $tidy(canton) AS canton, $tidy(parroquia) AS parish, $tidy(recinto) AS hamlet,
        (SELECT min(p.id) FROM persons p WHERE p.cedula = $tidy(f.cedula)) AS by_cedula,
        (SELECT min(p.id) FROM persons p WHERE p.name = $tidy(f.nombres_apellidos)) AS by_name
    FROM stg_fertilizante f
)
SELECT id, coalesce(by_cedula, by_name) AS beneficiario_id,
    CASE WHEN by_cedula IS NOT NULL THEN 'cedula' WHEN by_name IS NOT NULL THEN 'name'
        ELSE 'none' END AS matched_by,
    (SELECT min(a.id) FROM addresses a WHERE a.canton = b.canton
        AND (b.parish IS NULL OR a.parish = b.parish)
        AND (b.hamlet IS NULL OR a.hamlet = b.hamlet)) AS direccion_id
FROM batch b
