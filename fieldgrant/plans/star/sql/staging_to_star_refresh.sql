WITH $deliveries, $grants,
holders AS (SELECT cedula, min(id) AS stored_id FROM beneficiario GROUP BY ALL),
accepted AS (
    SELECT d.*, coalesce($text(d.cedula), 'TEMP_' || id) AS given_cedula,
        coalesce('stored ' || stored_id, 'new ' || given_cedula) AS person, stored_id
    FROM deliveries d
    LEFT JOIN holders h ON h.cedula = coalesce($text(d.cedula), 'TEMP_' || id)
    WHERE NOT processed
        AND (edad <> 0 AND anio <> 0 AND anio::BIGINT - edad NOT BETWEEN 1 AND 9999) IS NOT TRUE
),
-- A new recipient lives at the oldest stored address that equals theirs, in its own spelling.
homes AS (
    SELECT [$text(canton), $text(parroquia), $text(recinto_comuna_sector),
            $decimal(coordenada_x, 15, 2)::TEXT, $decimal(coordenada_y, 15, 2)::TEXT] AS address,
        first(canton ORDER BY id) AS stored_canton
    FROM direccion
    GROUP BY ALL
),
newcomers AS (
    SELECT person, given_cedula, [$text(canton), $text(parroquia), $text(hamlet),
        $decimal(x, 15, 2)::TEXT, $decimal(y, 15, 2)::TEXT] AS address
    FROM accepted
    WHERE stored_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY precedence, id) = 1
),
residents AS (
    SELECT 'stored ' || r.id AS person, cedula, false AS is_new_recipient, canton
    FROM beneficiario r JOIN direccion d ON d.id = direccion_id
    UNION ALL
    SELECT person, given_cedula, true, coalesce(stored_canton, n.address[1])
    FROM newcomers n LEFT JOIN homes h ON h.address IS NOT DISTINCT FROM n.address
),
memberships AS (
    SELECT 'stored ' || beneficiario_id AS person, asociacion FROM beneficiario_asociacion
    UNION ALL
    SELECT person, $text(association) FROM accepted
),
staged AS (
    SELECT 'stg_semilla' AS source, id, 'SEMILLAS' AS program, fecha_entrega,
        precio_unitario AS monto
    FROM stg_semilla
    UNION ALL
    SELECT 'stg_fertilizante', id, 'FERTILIZANTES', fecha_entrega, precio_kit FROM stg_fertilizante
),
all_grants AS (
    SELECT 'beneficio' AS source, id, program, 'stored ' || beneficiario_id AS person,
        upper(CASE WHEN program = 'SEMILLAS' THEN tipo_cultivo ELSE $trim(tipo_cultivo) END) AS code,
        fecha_entrega, area, monto
    FROM grants
    WHERE is_input
    UNION ALL
    SELECT source, id, program, person, coalesce(upper($text(crop)), 'NO_ESPECIFICADO'),
        fecha_entrega, area, monto
    FROM accepted JOIN staged USING (source, id)
)
SELECT source, id AS source_id, program, cedula, is_new_recipient,
    person IN (SELECT person FROM all_grants WHERE program = 'SEMILLAS') AS es_beneficiario_semillas,
    coalesce((SELECT arg_min(provincia, orden) FROM canton_provincia c
        WHERE c.canton = upper(r.canton)), 'NO ESPECIFICADO') AS provincia,
    coalesce((SELECT min(asociacion) FROM memberships m WHERE m.person = r.person),
        'SIN ORGANIZACIÓN') AS organizacion,
    codigo AS codigo_cultivo, fecha_entrega AS fecha_beneficio,
    coalesce(area, CASE WHEN program = 'FERTILIZANTES' THEN 0 END)::DECIMAL(10, 2)
        AS hectarias_sembradas,
    coalesce(monto, CASE WHEN program = 'FERTILIZANTES' THEN 0 END)::DECIMAL(12, 2)
        AS valor_monetario
FROM all_grants
JOIN residents r USING (person)
JOIN catalogo_cultivos ON codigo = code
WHERE fecha_entrega IS NOT NULL
