WITH tidy AS (
    SELECT id, $tidy(cedula) AS cedula, $tidy(nombres_apellidos) AS name,
        $tidy(telefono) AS telefono, $tidy(genero) AS genero
    FROM stg_semilla
    WHERE NOT processed
),
batch AS (
    FROM tidy
    WHERE name <> 'NULL'
    QUALIFY id = min(id) OVER (PARTITION BY cedula, CASE WHEN cedula IS NULL THEN name END)
),
matched AS (
    SELECT *, coalesce(
        (SELECT min(r.id) FROM beneficiario r WHERE r.cedula = b.cedula),
        (SELECT min(r.id) FROM beneficiario r WHERE $tidy(r.nombres_completos) = b.name)) AS found
    FROM batch b
)
SELECT CASE WHEN count(m.id) > 0 THEN 'updated' ELSE 'unchanged' END AS action, r.id AS ref_id,
    coalesce(arg_max(m.cedula, m.id), r.cedula) AS cedula,
    coalesce(arg_max(m.name, m.id), r.nombres_completos) AS nombres_completos,
    coalesce(arg_max(m.telefono, m.id), r.telefono) AS telefono,
    coalesce(arg_max(m.genero, m.id), r.genero) AS genero
FROM beneficiario r
LEFT JOIN matched m ON m.found = r.id
GROUP BY r.id, r.cedula, r.nombres_completos, r.telefono, r.genero
UNION ALL
SELECT 'inserted', id, cedula, name, telefono, genero FROM matched WHERE found IS NULL
