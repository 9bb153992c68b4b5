-- clean_fertilizer: the staged fertilizer rows after that program's cleaning rules.
clean_fertilizer AS (
    SELECT id, processed, $tidy(nombres_apellidos) AS nombres_apellidos,
        $tidy(asociaciones) AS asociaciones, $tidy(canton) AS canton,
        $tidy(parroquia) AS parroquia, $tidy(recinto) AS recinto,
        CASE
            WHEN $tidy(genero) IN ('M', 'MASC', 'HOMBRE') THEN 'MASCULINO'
            WHEN $tidy(genero) IN ('F', 'FEM', 'MUJER') THEN 'FEMENINO'
            ELSE $tidy(genero)
        END AS genero,
        CASE $tidy(cultivo)
            WHEN 'MAÍZ' THEN 'MAIZ' WHEN 'PLÁTANO' THEN 'PLATANO' WHEN 'CAFE' THEN 'CACAO'
            ELSE $tidy(cultivo)
        END AS cultivo,
        CASE WHEN length(regexp_replace(cedula, '[^0-9]', '', 'g')) IN (10, 13)
            THEN regexp_replace(cedula, '[^0-9]', '', 'g') END AS cedula,
        nullif(trim(regexp_replace(telefono, '[^0-9 /-]', '', 'g')), '') AS telefono,
        nullif(regexp_replace(coord_x, '[^0-9.-]', '', 'g'), '') AS coord_x,
        nullif(regexp_replace(coord_y, '[^0-9.-]', '', 'g'), '') AS coord_y,
        CASE WHEN edad BETWEEN 0 AND 120 THEN edad END AS edad,
        CASE WHEN fecha_entrega BETWEEN '2020-01-01' AND '2025-08-31' THEN fecha_entrega END
            AS fecha_entrega
    FROM stg_fertilizante
)
