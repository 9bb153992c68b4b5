-- strict_verdicts: the strict rules that each staged seed row breaks.
strict_inputs AS (
    SELECT * REPLACE ($tidy(cedula) AS cedula), $tidy(coordenada_x) AS x, $tidy(coordenada_y) AS y
    FROM stg_semilla
),
strict_verdicts AS (
    SELECT id, [code FOR code IN [
        CASE WHEN NOT (regexp_full_match(cedula, '[0-9]{10}') AND cedula[1:2] BETWEEN '01' AND '24'
            AND cedula[3] <= '6' AND $luhn(cedula)) THEN 'CEDULA' END,
        CASE WHEN year(fecha_retiro) <> anio THEN 'ANIO' END,
        CASE WHEN abs(hectarias_beneficiadas::DECIMAL(20, 2) * precio_unitario - inversion) > 0.01
            THEN 'INVERSION' END,
        CASE WHEN hectarias_beneficiadas > hectarias_totales THEN 'HECTAREAS' END,
        CASE WHEN x IS NOT NULL AND ($double(x) BETWEEN -82 AND -75
            OR $double(x) BETWEEN 500000 AND 800000) IS NOT TRUE THEN 'COORD_X' END,
        CASE WHEN y IS NOT NULL AND ($double(y) BETWEEN -5 AND 2
            OR $double(y) BETWEEN 9700000 AND 10100000) IS NOT TRUE THEN 'COORD_Y' END,
        CASE WHEN $tidy(organizacion) IS NOT NULL AND $tidy(nombres_apellidos) IS NULL
            THEN 'SIN_BENEFICIARIO' END,
        CASE WHEN hectarias_beneficiadas > 0 AND $tidy(cultivo) IS NULL THEN 'SIN_CULTIVO' END
    ] IF code IS NOT NULL] AS errors
    FROM strict_inputs
)
