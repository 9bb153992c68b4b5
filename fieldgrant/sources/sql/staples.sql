-- staples: the grants for rice and maize, with mechanization valued at a flat rate per service.
$grants,
staples AS (
    SELECT *, tipo_cultivo AS crop, CASE crop WHEN 'ARROZ' THEN 200 ELSE 70 END AS rate,
        CASE WHEN program = 'MECANIZACION' THEN rate ELSE coalesce(monto, 0) END AS value
    FROM grants
    WHERE tipo_cultivo IN ('ARROZ', 'MAIZ')
)
