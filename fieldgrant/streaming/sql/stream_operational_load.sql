-- Without recipient_id and grant_id, which are generated.
SELECT id, CASE WHEN bare IS NULL THEN 'no_cedula' ELSE 'ok' END AS status, bare AS cedula,
    (SELECT min(r.id) FROM beneficiario r WHERE r.cedula = bare) AS stored_recipient_id,
    CASE WHEN bare IS NOT NULL THEN precio_kit END::DECIMAL(12, 2) AS monto,
    CASE WHEN bare IS NOT NULL THEN upper($text(cultivo)) END AS tipo_cultivo
FROM (SELECT *, $text(cedula) AS bare FROM stg_fertilizante)
WHERE NOT processed
