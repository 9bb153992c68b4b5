WITH $grants, $catalogue,
cells AS (
    SELECT program, coalesce(tipo_cultivo, 'NO_ESPECIFICADO') AS crop, count(*) AS grants,
        count(DISTINCT beneficiario_id) AS recipients, sum(monto) AS amount, count(monto) AS priced,
        min(monto) AS min_amount, max(monto) AS max_amount, sum(area) AS hectares,
        sum(sum(monto)) OVER (PARTITION BY program) AS whole
    FROM grants
    GROUP BY program, crop
)
SELECT program, crop, attributes ->> 'nombre_cultivo' AS crop_name, grants, recipients, amount,
    $cents(amount, priced) AS mean_amount, min_amount, max_amount, hectares,
    $cents(100 * amount, whole) AS pct_of_program
FROM cells LEFT JOIN catalogue ON codigo = crop
