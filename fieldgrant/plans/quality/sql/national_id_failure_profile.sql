WITH people AS (SELECT DISTINCT cedula, nombres_apellidos FROM stg_semilla WHERE cedula <> 'None')
SELECT
    CASE
        WHEN NOT regexp_full_match(bare, '[0-9]{10}') THEN 'LONGITUD'
        WHEN bare[1:2] NOT BETWEEN '01' AND '24' THEN 'PROVINCIA'
        WHEN bare[3] > '6' THEN 'TERCER_DIGITO'
        WHEN NOT $luhn(bare) THEN 'VERIFICADOR'
        ELSE 'OK'
    END AS reason,
    count(*) AS pairs, 100 * count(*) / (SELECT count(*) FROM people) AS pct,
    list(DISTINCT bare ORDER BY bare)[1:5] AS examples
FROM (SELECT $trim(cedula) AS bare FROM people)
GROUP BY reason
