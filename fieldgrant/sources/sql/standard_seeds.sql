-- standard_seeds: each staged seed row's crop and place names in canonical spelling.
respelled AS (
    SELECT id, [
        regexp_replace(translate($tidy(t), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[\t-\r\x85\pZ]+', ' ', 'g')
        FOR t IN [cultivo, canton, parroquia, localidad]
    ] AS texts
    FROM stg_semilla
),
standard_seeds AS (
    SELECT id,
        CASE
            WHEN texts[1] IN ('ARROZ', 'MAIZ', 'SOYA', 'CACAO', 'BANANO', 'PLATANO') THEN texts[1]
            WHEN texts[1] = 'SOJA' THEN 'SOYA'
            WHEN texts[1] IS NOT NULL THEN 'OTRO'
        END AS tipo_cultivo,
        texts[2] AS canton, texts[3] AS parroquia, texts[4] AS localidad
    FROM respelled
)
