WITH $standard_seeds, $catalogue,
judged AS (
    SELECT id, cedula, nombres_apellidos, $tidy(organizacion) AS organizacion,
        CASE WHEN fecha_retiro BETWEEN '2000-01-01' AND '2026-08-31' THEN fecha_retiro END
            AS fecha_retiro,
        CASE WHEN hectarias_totales >= 0 THEN hectarias_totales END AS hectarias_totales,
        greatest(hectarias_beneficiadas, 0)::DECIMAL(10, 2) AS hectarias_beneficiadas,
        greatest(inversion, 0)::DECIMAL(12, 2) AS inversion
    FROM stg_semilla
    WHERE NOT processed
),
$lenient_verdicts
SELECT id, coalesce(cedula_corregida, $tidy(nombres_apellidos)) AS person_key,
    min(id) OVER (PARTITION BY person_key) AS person_first_id,
    canton || '|' || coalesce(parroquia, '') || '|' || coalesce(localidad, '') AS place_key,
    organizacion, tipo_cultivo,
    CASE WHEN codigo IS NULL AND tipo_cultivo IS NOT NULL THEN 'NO_CLASIFICADO'
        ELSE attributes ->> 'clasificacion_economica' END AS clasificacion_economica,
    fecha_retiro, hectarias_beneficiadas, inversion
FROM lenient_verdicts
JOIN standard_seeds USING (id)
LEFT JOIN catalogue ON codigo = tipo_cultivo
WHERE len(errors) = 0 AND $tidy(nombres_apellidos) <> 'NULL'
