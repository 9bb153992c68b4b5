-- Without the three dimension keys.
WITH $grants, $places, $main_organizations
SELECT g.id AS beneficio_id,
    CASE WHEN program = 'SEMILLAS' AND created_at < '2024-01-01' AND upper(tipo_cultivo) = codigo
        THEN 'batch' ELSE 'stream' END AS origin,
    program, cedula,
    r.id IN (SELECT beneficiario_id FROM grants WHERE program = 'SEMILLAS')
        AS es_beneficiario_semillas,
    direccion_id, coalesce(provincia, 'NO ESPECIFICADO') AS provincia,
    coalesce(organization, 'SIN ORGANIZACIÓN') AS organizacion, codigo AS codigo_cultivo,
    fecha_entrega AS fecha_beneficio,
    coalesce(area, CASE WHEN program = 'FERTILIZANTES' THEN 0 END)::DECIMAL(10, 2)
        AS hectarias_sembradas,
    coalesce(monto, CASE WHEN program = 'FERTILIZANTES' THEN 0 END)::DECIMAL(12, 2)
        AS valor_monetario
FROM grants g
JOIN catalogo_cultivos ON codigo = upper($trim(tipo_cultivo))
JOIN beneficiario r ON r.id = g.beneficiario_id
JOIN places p ON p.id = r.direccion_id
LEFT JOIN main_organizations o ON o.beneficiario_id = r.id
WHERE fecha_entrega IS NOT NULL
