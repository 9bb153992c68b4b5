-- catalogue: each crop code with its attributes, null if they are no readable JSON.
catalogue AS (
    SELECT codigo, CASE WHEN json_valid(atributos) THEN atributos END::JSON AS attributes
    FROM catalogo_cultivos
)
