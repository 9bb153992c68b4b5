WITH $standard_seeds,
contacts AS (
    SELECT id, $tidy(genero) AS gender, $tidy(observacion) AS note,
        regexp_replace(telefono, '[^0-9]', '', 'g') AS digits
    FROM stg_semilla
)
SELECT id,
    CASE
        WHEN gender IN ('MASCULINO', 'HOMBRE', 'M') THEN 'M'
        WHEN gender IN ('FEMENINO', 'MUJER', 'F') THEN 'F'
        WHEN gender IS NOT NULL THEN 'O'
    END AS genero,
    CASE
        WHEN length(digits) = 9 OR digits LIKE '0_________' THEN '+593' || right(digits, 9)
        ELSE nullif(digits, '')
    END AS telefono,
    tipo_cultivo, canton, parroquia, localidad,
    CASE note
        WHEN 'ENTREGADO' THEN 'RECIBIDO' WHEN 'EN PROCESO' THEN 'PENDIENTE'
        WHEN 'ANULADO' THEN 'CANCELADO' ELSE coalesce(note, 'SIN ESTADO')
    END AS estado
FROM contacts JOIN standard_seeds USING (id)
