WITH $grants, $places,
located AS (
    SELECT g.*, coalesce(provincia, 'NO ESPECIFICADO') AS provincia
    FROM grants g JOIN beneficiario r ON r.id = beneficiario_id JOIN places p ON p.id = direccion_id
),
ranking AS (
    SELECT provincia,
        (row_number() OVER (ORDER BY count(DISTINCT beneficiario_id) DESC, provincia))::INT
            AS province_position
    FROM located
    WHERE provincia <> 'NO ESPECIFICADO'
    GROUP BY provincia
),
cells AS (
    SELECT program, provincia, count(*) AS grants, count(DISTINCT beneficiario_id) AS recipients,
        sum(monto) AS amount, count(monto) AS priced
    FROM located
    GROUP BY ALL
)
SELECT cells.* EXCLUDE (priced), $cents(amount, priced) AS mean_amount, province_position
FROM cells LEFT JOIN ranking USING (provincia)
