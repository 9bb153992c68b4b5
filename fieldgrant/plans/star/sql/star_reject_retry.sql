-- Without cultivo_key.
WITH $grants, $places, $main_organizations,
crops AS (
    SELECT code, bool_or(is_catalogued) AS is_catalogued
    FROM (
        SELECT codigo AS code, true AS is_catalogued FROM catalogo_cultivos
        UNION ALL SELECT upper($text(cultivo)), false FROM stg_semilla
        UNION ALL SELECT upper($text(cultivo)), false FROM stg_fertilizante
    )
    GROUP BY code
),
judged AS (
    SELECT g.id AS beneficio_id, program, is_catalogued, created_at < '2025-01-01' AS is_early,
        CASE WHEN code IS NULL THEN 'unknown_crop' WHEN fecha_entrega IS NULL THEN 'no_date'
            WHEN r.id IS NULL THEN 'no_person' WHEN p.id IS NULL THEN 'no_place' ELSE 'loaded'
        END AS outcome,
        cedula, provincia, organization, code, fecha_entrega, area, monto
    FROM grants g
    LEFT JOIN crops ON code = upper($trim(tipo_cultivo))
    LEFT JOIN beneficiario r ON r.id = g.beneficiario_id
    LEFT JOIN places p ON p.id = r.direccion_id
    LEFT JOIN main_organizations o ON o.beneficiario_id = r.id
),
facts AS (
    SELECT beneficio_id, CASE WHEN is_early AND is_catalogued THEN 1 ELSE 2 END AS load_run, cedula,
        coalesce(provincia, 'NO ESPECIFICADO') AS provincia,
        coalesce(organization, 'SIN ORGANIZACIÓN') AS organizacion, code AS codigo_cultivo,
        fecha_entrega AS fecha_beneficio,
        coalesce(area, CASE WHEN program = 'FERTILIZANTES' THEN 0 END)::DECIMAL(10, 2)
            AS hectarias_sembradas,
        coalesce(monto, CASE WHEN program = 'FERTILIZANTES' THEN 0 END)::DECIMAL(12, 2)
            AS valor_monetario
    FROM judged
    WHERE outcome = 'loaded'
)
SELECT beneficio_id, program,
    CASE WHEN is_early THEN CASE WHEN is_catalogued THEN outcome ELSE 'unknown_crop' END END
        AS first_outcome,
    outcome, facts.* EXCLUDE (beneficio_id)
FROM judged LEFT JOIN facts USING (beneficio_id)
