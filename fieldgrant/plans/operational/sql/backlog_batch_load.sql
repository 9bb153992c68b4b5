WITH $deliveries,
amounts (source, id, monto) AS (
    SELECT 'stg_semilla', id, precio_unitario FROM stg_semilla
    UNION ALL SELECT 'stg_fertilizante', id, precio_kit FROM stg_fertilizante
    UNION ALL SELECT 'stg_plantas', id, round(precio_unitario, 2) FROM stg_plantas
    UNION ALL SELECT 'stg_mecanizacion', id, inversion FROM stg_mecanizacion
),
pending AS (
    SELECT source, precedence, id, monto,
        row_number() OVER (PARTITION BY source ORDER BY id) AS number,
        count(*) OVER (PARTITION BY source) AS backlog,
        (edad <> 0 AND anio <> 0 AND anio::BIGINT - edad NOT BETWEEN 1 AND 9999) IS NOT TRUE AS ok,
        coalesce($text(cedula), 'TEMP_' || id) AS person, $text(association) AS asociacion,
        to_json([$text(canton), $text(parroquia), $text(hamlet),
            $decimal(x, 15, 2)::TEXT, $decimal(y, 15, 2)::TEXT]) AS address
    FROM deliveries JOIN amounts USING (source, id)
    WHERE NOT processed
),
stored_addresses AS (
    SELECT to_json([$text(canton), $text(parroquia), $text(recinto_comuna_sector),
        $decimal(coordenada_x, 15, 2)::TEXT, $decimal(coordenada_y, 15, 2)::TEXT])
    FROM direccion
),
judged AS (
    SELECT *,
        ok AND person NOT IN (SELECT cedula FROM beneficiario WHERE cedula IS NOT NULL)
            AND row_number() OVER (PARTITION BY ok, person ORDER BY precedence, id) = 1
            AS adds_recipient,
        ok AND address NOT IN (FROM stored_addresses)
            AND row_number() OVER (PARTITION BY ok, address ORDER BY precedence, id) = 1
            AS adds_address,
        ok AND asociacion IS NOT NULL
            AND asociacion NOT IN (SELECT asociacion FROM beneficiario_asociacion)
            AND row_number() OVER (PARTITION BY ok, asociacion ORDER BY precedence, id) = 1
            AS adds_association
    FROM pending
)
SELECT source,
    (number - 1) // CASE WHEN precedence <= 2 THEN 1000 ELSE 100 END + 1 AS batch_no,
    min(id) AS first_id, max(id) AS last_id,
    count(*) FILTER (ok) AS grants, count(*) FILTER (NOT ok) AS errors,
    coalesce(sum(monto) FILTER (ok), 0)::DECIMAL(38, 2) AS amount,
    count(*) FILTER (adds_recipient) AS new_recipients,
    count(*) FILTER (adds_address) AS new_addresses,
    count(*) FILTER (adds_association) AS new_associations,
    min(backlog - number) AS pending_after
FROM judged
GROUP BY source, batch_no
