WITH $grants,
keywords AS (
    SELECT unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT ['MAIZ', 'ARROZ', 'SOYA', 'FREJOL', 'FRIJOL', 'CACAO', 'CAFE', 'BANANO', 'PLATANO',
        'PAPA', 'YUCA', 'TOMATE', 'CEBOLLA', 'HORTALIZA', 'VERDURA', 'FRUTA', 'PASTO', 'FORRAJE']
        AS words)
),
matched AS (
    SELECT *, (SELECT arg_min(word, place) FROM keywords WHERE contains(upper(tipo_cultivo), word))
        AS word
    FROM grants
)
SELECT
    CASE
        WHEN word = 'FRIJOL' THEN 'FREJOL'
        WHEN word IN ('BANANO', 'PLATANO') THEN 'BANANO/PLATANO'
        WHEN word IN ('HORTALIZA', 'VERDURA') THEN 'HORTALIZAS'
        WHEN word = 'FRUTA' THEN 'FRUTAS'
        WHEN word IN ('PASTO', 'FORRAJE') THEN 'PASTOS/FORRAJES'
        ELSE coalesce(word, 'OTROS CULTIVOS')
    END AS category,
    count(*) AS grants, count(DISTINCT beneficiario_id) AS recipients, sum(monto) AS amount,
    sum(area) AS hectares
FROM matched
GROUP BY ALL
