WITH $grants
SELECT
    CASE WHEN upper($trim(genero)) IN ('M', 'MASCULINO') THEN 'Masculino'
        WHEN upper($trim(genero)) IN ('F', 'FEMENINO') THEN 'Femenino'
        ELSE 'No especificado' END AS gender,
    count(*) AS persons,
    count(*) FILTER (id IN (SELECT beneficiario_id FROM grants WHERE program = 'SEMILLAS'))
        AS seed_recipients,
    100 * count(*) / sum(count(*)) OVER () AS pct
FROM beneficiario
GROUP BY gender
