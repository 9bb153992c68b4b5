WITH stated AS (
    SELECT nullif(nullif(COLUMNS('^(cedula|nombres_apellidos|numero_acta|canton)$'), ''), 'None')
    FROM stg_semilla
)
SELECT count(*) AS total, count(DISTINCT nombres_apellidos) AS distinct_names,
    count(DISTINCT cedula) AS distinct_ids,
    count(DISTINCT coalesce(cedula, nombres_apellidos)) AS distinct_persons,
    count(*) FILTER (coalesce(lower(nombres_apellidos), 'none') IN ('none', 'nan', 'null'))
        AS invalid_names,
    total - count(numero_acta) AS missing_acta, total - count(nombres_apellidos) AS missing_name,
    total - count(canton) AS missing_canton,
    total - count(numero_acta || nombres_apellidos || canton) AS incomplete,
    count(DISTINCT nombres_apellidos) FILTER ((numero_acta || canton) IS NOT NULL) AS complete_names,
    distinct_persons - complete_names AS persons_lost
FROM stated
