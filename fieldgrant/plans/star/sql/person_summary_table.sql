WITH $grants, $places
SELECT r.id AS persona_id, r.cedula, p.canton, coalesce(p.provincia, 'NO ESPECIFICADO') AS provincia,
    count(g.id) AS grants, count(DISTINCT year(fecha_entrega)) AS years, sum(monto) AS amount,
    avg(monto) AS mean_amount, max(fecha_entrega) AS last_date,
    string_agg(DISTINCT crop, ', ' ORDER BY crop) AS crops
FROM beneficiario r
LEFT JOIN places p ON p.id = r.direccion_id
LEFT JOIN (SELECT *, coalesce(upper(tipo_cultivo), 'NO_ESPECIFICADO') AS crop FROM grants) g
    ON g.beneficiario_id = r.id AND fecha_entrega IS NOT NULL
WHERE r.id IN (SELECT beneficiario_id FROM grants WHERE program = 'SEMILLAS')
GROUP BY ALL
