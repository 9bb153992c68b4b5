WITH $seed_export,
stg_semilla AS (FROM typed SEMI JOIN (FROM export_verdicts WHERE reject_reason IS NULL) USING (id)),
$standard_seeds,
judged AS (
    SELECT id, cedula, nombres_apellidos, $tidy(organizacion) AS organizacion,
        CASE WHEN fecha_retiro BETWEEN '2000-01-01' AND '2026-08-31' THEN fecha_retiro END
            AS fecha_retiro,
        CASE WHEN hectarias_totales >= 0 THEN hectarias_totales END AS hectarias_totales,
        greatest(hectarias_beneficiadas, 0)::DECIMAL(10, 2) AS hectarias_beneficiadas,
        greatest(inversion, 0)::DECIMAL(12, 2) AS inversion
    FROM stg_semilla
),
$lenient_verdicts,
benefits AS (
    SELECT *, $tidy(nombres_apellidos) AS name, coalesce(cedula_corregida, name) AS person_key
    FROM lenient_verdicts JOIN standard_seeds USING (id)
    WHERE len(errors) = 0 AND name <> 'NULL'
),
persons AS (
    SELECT person_key, name, coalesce(hectarias_totales > 0, false) AS has_land, organizacion
    FROM benefits
    QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY id) = 1
),
granted AS (
    FROM benefits
    WHERE fecha_retiro IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_key, fecha_retiro ORDER BY id) = 1
)
SELECT id, person_key, p.name AS nombres_apellidos, has_land AS es_beneficiario_semillas,
    coalesce(CASE WHEN has_land THEN p.organizacion END, 'SIN ORGANIZACIÓN') AS organizacion,
    canton || '|' || coalesce(parroquia, '') || '|' || coalesce(localidad, '') AS place_key,
    coalesce((SELECT arg_min(provincia, orden) FROM canton_provincia c
        WHERE c.canton = upper(g.canton)), 'NO ESPECIFICADO') AS provincia,
    tipo_cultivo AS codigo_cultivo, fecha_retiro AS fecha_beneficio,
    hectarias_beneficiadas AS hectarias_sembradas, inversion AS valor_monetario
FROM granted g JOIN persons p USING (person_key)
WHERE canton IS NOT NULL AND tipo_cultivo IS NOT NULL
