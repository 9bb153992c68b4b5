-- balances: what each registered grower received, against their cost at the published rates.
$staples,
balances AS (
    SELECT beneficiario_id, cedula, nombres_completos, count(*) AS grants, sum(value) AS received,
        sum(coalesce(area, 0) * CASE crop WHEN 'ARROZ' THEN 1590.99 ELSE 1835.30 END) AS cost,
        (received * 100)::HUGEINT * 10000000000000000000000 // (cost * 10000)::HUGEINT AS covered
    FROM staples s
    JOIN beneficiario r ON r.id = s.beneficiario_id
    GROUP BY beneficiario_id, cedula, nombres_completos
    HAVING cost > 0
)
