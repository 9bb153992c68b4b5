WITH $grants
SELECT program,
    CASE WHEN codigo IS NULL THEN 'unknown_crop' WHEN fecha_entrega IS NULL THEN 'no_date'
        WHEN r.id IS NULL THEN 'no_person' WHEN d.id IS NULL THEN 'no_place' ELSE 'loaded'
    END AS outcome,
    count(*) AS grants, count(DISTINCT beneficiario_id) AS recipients,
    coalesce(sum(monto), 0) AS amount, coalesce(sum(area), 0) AS hectares
FROM grants
LEFT JOIN catalogo_cultivos ON codigo = upper($trim(tipo_cultivo))
LEFT JOIN beneficiario r ON r.id = beneficiario_id
LEFT JOIN direccion d ON d.id = direccion_id
GROUP BY ALL
