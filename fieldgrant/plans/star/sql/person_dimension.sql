-- Without persona_key. A band's place in its list is one more than the edges below the value.
WITH $grants, $main_organizations
SELECT id AS persona_id, cedula, coalesce(genero, 'NO ESPECIFICADO') AS genero,
    2025 - year(fecha_nacimiento) AS edad,
    CASE WHEN edad IS NULL THEN 'NO ESPECIFICADO' ELSE [
        'MENOR', 'JOVEN (18-25)', 'ADULTO JOVEN (26-35)', 'ADULTO (36-45)', 'ADULTO MADURO (46-55)',
        'ADULTO MAYOR (56-65)', 'TERCERA EDAD (66-75)', 'TERCERA EDAD AVANZADA (>75)'
    ][1 + len([e FOR e IN [17, 25, 35, 45, 55, 65, 75] IF e < edad])] END AS grupo_etario,
    CASE WHEN (hectarias_totales >= 0) IS NOT TRUE THEN 'NO ESPECIFICADO' ELSE [
        'SIN TIERRA', 'MICRO (<= 0.5 ha)', 'MINIFUNDIO (0.5-1 ha)', 'PEQUEÑO (1-2 ha)',
        'PEQUEÑO-MEDIANO (2-5 ha)', 'MEDIANO (5-10 ha)', 'MEDIANO-GRANDE (10-20 ha)',
        'GRANDE (20-50 ha)', 'MUY GRANDE (>50 ha)'
    ][1 + len([e FOR e IN [0, 0.5, 1, 2, 5, 10, 20, 50] IF e < hectarias_totales])] END
        AS rango_hectarias,
    id IN (SELECT beneficiario_id FROM grants WHERE program = 'SEMILLAS')
        AS es_beneficiario_semillas,
    organization AS organizacion_nombre
FROM beneficiario LEFT JOIN main_organizations ON beneficiario_id = id
