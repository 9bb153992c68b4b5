-- accepted: the pending deliveries that become grants when each program is loaded by itself.
$deliveries,
identified AS (
    SELECT source, id, coalesce($text(cedula), 'TEMP_' || id) AS cedula,
        coalesce($text(name), composed_name, 'NO_ESPECIFICADO') AS name,
        upper($text(crop)) AS crop
    FROM deliveries
    WHERE NOT processed
        AND (edad <> 0 AND anio <> 0 AND anio::BIGINT - edad NOT BETWEEN 1 AND 9999) IS NOT TRUE
),
accepted AS (
    SELECT source, id, cedula, stored_name IS NULL AS is_new_recipient, crop,
        coalesce(stored_name, first(name) OVER (PARTITION BY source, cedula ORDER BY id)) AS name
    FROM identified
    LEFT JOIN (
        SELECT cedula, arg_min(nombres_completos, id) AS stored_name FROM beneficiario GROUP BY ALL
    ) USING (cedula)
)
