WITH $grants,
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY beneficiario_id, program, tipo_cultivo, fecha_entrega, monto, area, acta,
            lugar_entrega, observaciones, anio_beneficio
        ORDER BY id) AS copy
    FROM grants
)
SELECT program, count(*) AS grants, count(*) FILTER (copy = 2) AS repeated_deliveries,
    count(*) FILTER (copy > 1) AS surplus_grants,
    coalesce(sum(monto) FILTER (copy > 1), 0) AS surplus_amount,
    coalesce(sum(area) FILTER (copy > 1), 0) AS surplus_hectares,
    100 * surplus_grants / count(*) AS surplus_pct
FROM numbered
GROUP BY program
