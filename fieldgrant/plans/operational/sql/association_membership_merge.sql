WITH $deliveries,
pairs AS (
    SELECT cedula, asociacion, true AS is_stored
    FROM beneficiario_asociacion JOIN beneficiario ON id = beneficiario_id
    UNION ALL
    SELECT coalesce($text(cedula), 'TEMP_' || id), $text(association), false
    FROM deliveries
    WHERE NOT processed AND $text(association) IS NOT NULL
)
SELECT cedula, asociacion, count(*) FILTER (NOT is_stored) AS staged_rows,
    NOT bool_or(is_stored) AS is_new_membership,
    asociacion NOT IN (SELECT asociacion FROM beneficiario_asociacion) AS is_new_association
FROM pairs
GROUP BY cedula, asociacion
