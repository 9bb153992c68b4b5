WITH people AS (SELECT DISTINCT cedula, nombres_apellidos FROM stg_semilla WHERE cedula <> 'None')
SELECT prefix, count(*) AS pairs,
    CASE WHEN NOT regexp_full_match(prefix, '[0-9]{2}') THEN 'non_numeric'
        WHEN prefix::INT > 24 THEN 'out_of_range' ELSE 'ok' END AS status
FROM (SELECT cedula[1:2] AS prefix FROM people WHERE length(cedula) >= 2)
GROUP BY prefix
