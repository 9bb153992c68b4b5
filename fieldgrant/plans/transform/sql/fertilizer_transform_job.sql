WITH $clean_fertilizer,
judged AS (
    SELECT *, cedula IS NOT NULL AND (nombres_apellidos IS NULL OR (length(cedula) = 10
        AND cedula[1:2] NOT BETWEEN '01' AND '30' AND cedula[1:2] < '90')) AS is_invalid
    FROM clean_fertilizer
    WHERE NOT processed
),
good AS (SELECT * REPLACE (cedula[1:10] AS cedula) FROM judged WHERE NOT is_invalid),
people AS (FROM good WHERE nombres_apellidos IS NOT NULL)
SELECT 'invalid' AS entity, count(*) AS row_count FROM judged WHERE is_invalid
UNION ALL SELECT 'benefits', count(*) FROM good
UNION ALL SELECT 'persons',
    count(DISTINCT cedula) + count(DISTINCT nombres_apellidos) FILTER (cedula IS NULL) FROM people
UNION ALL SELECT 'recipients', count(DISTINCT (cedula, nombres_apellidos)) FROM people
UNION ALL SELECT 'organizations', count(DISTINCT asociaciones) FROM good
UNION ALL SELECT 'places', count(DISTINCT (canton, parroquia, recinto)) FROM good
    WHERE canton IS NOT NULL
UNION ALL SELECT 'crops', count(DISTINCT cultivo) FROM good
