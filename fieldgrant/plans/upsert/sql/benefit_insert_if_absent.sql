WITH batch AS (
    SELECT id, (SELECT min(r.id) FROM beneficiario r WHERE r.cedula = $trim(s.cedula))
        AS beneficiario_id, coalesce(fecha_retiro, fecha_entrega) AS fecha
    FROM stg_semilla s
    WHERE NOT processed
)
SELECT *,
    CASE
        WHEN beneficiario_id IS NULL THEN 'no_person'
        WHEN fecha IS NULL THEN 'no_date'
        WHEN EXISTS (FROM beneficio g WHERE g.beneficiario_id = batch.beneficiario_id
            AND g.fecha_entrega = fecha AND upper(tipo_beneficio) = 'SEMILLAS') THEN 'exists'
        WHEN id > min(id) OVER (PARTITION BY beneficiario_id, fecha) THEN 'repeat'
        ELSE 'inserted'
    END AS outcome
FROM batch
