WITH priced (program, id, nombres_completos, processed, cultivo, units, price) AS (
    SELECT 'SEMILLAS', id, nombres_apellidos, processed, cultivo,
        coalesce(entrega, 0)::DECIMAL(20, 2), precio_unitario
    FROM stg_semilla
    UNION ALL
    SELECT 'FERTILIZANTES', id, nombres_apellidos, processed, cultivo, 1, precio_kit
    FROM stg_fertilizante
    UNION ALL
    SELECT 'MECANIZACION', id, nombres_apellidos, processed, cultivo,
        coalesce(hectareas_beneficiadas, 0), 200
    FROM stg_mecanizacion
)
SELECT program,
    (row_number() OVER (PARTITION BY program ORDER BY units * price DESC, id))::INT AS position,
    id, nombres_completos, units, price, (units * price)::DECIMAL(38, 2) AS cost
FROM priced
WHERE processed AND upper(trim(cultivo, ' ')) = 'ARROZ' AND price > 0
QUALIFY position <= 5
