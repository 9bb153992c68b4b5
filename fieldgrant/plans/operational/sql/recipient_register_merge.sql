-- Without recipient_id, which is generated.
WITH $deliveries,
candidates AS (
    SELECT 0 AS precedence, cedula, 'beneficiario' AS source, id AS source_id, nombres_completos,
        telefono, genero, fecha_nacimiento
    FROM beneficiario
    UNION ALL
    SELECT precedence, coalesce($text(cedula), 'TEMP_' || id), source, id,
        coalesce($text(name), composed_name, 'NO_ESPECIFICADO'), $text(telefono), $text(genero),
        CASE WHEN edad <> 0 AND anio <> 0 AND anio::BIGINT - edad BETWEEN 1 AND 9999
            THEN make_date(anio::BIGINT - edad, 1, 1) END
    FROM deliveries
    WHERE NOT processed
)
SELECT * EXCLUDE (precedence)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY cedula ORDER BY precedence, source_id) = 1
