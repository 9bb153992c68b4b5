-- Without organizacion_key.
WITH names AS (SELECT DISTINCT asociacion AS nombre, upper(asociacion) AS n FROM beneficiario_asociacion)
SELECT nombre,
    CASE WHEN n LIKE '%COOP%' THEN 'COOPERATIVA' WHEN n LIKE '%ASOC%' THEN 'ASOCIACION'
        ELSE coalesce([word FOR word IN
            ['JUNTA', 'CENTRO', 'COMITE', 'UNION', 'FEDERACION', 'FUNDACION', 'EMPRESA']
            IF contains(n, word)][1], 'OTROS')
    END AS tipo,
    CASE
        WHEN regexp_matches(n, 'AGRICOLA|AGRICULTORES') THEN 'AGRICOLA'
        WHEN regexp_matches(n, 'GANADERO|GANADERIA') THEN 'GANADERA'
        WHEN regexp_matches(n, 'PECUARI[OA]') THEN 'PECUARIA'
        WHEN regexp_matches(n, 'AGROINDUSTRIAL') THEN 'AGROINDUSTRIAL'
        WHEN regexp_matches(n, 'CAMPESIN[OA]') THEN 'CAMPESINA'
        WHEN regexp_matches(n, 'PRODUCTOR') THEN 'PRODUCTORES'
        WHEN regexp_matches(n, 'MUJERES|FEMENINO') THEN 'MUJERES'
        ELSE 'GENERAL'
    END AS categoria,
    'ACTIVA' AS estado
FROM names
WHERE nombre <> 'SIN ORGANIZACIÓN'
UNION ALL
SELECT 'SIN ORGANIZACIÓN', 'NO_APLICA', 'NO_APLICA', 'ACTIVA'
