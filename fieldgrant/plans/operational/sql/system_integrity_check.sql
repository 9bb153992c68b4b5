WITH checks (check_name, rows_checked, violations) AS (
    SELECT 'grants_without_recipient', count(*),
        count(*) FILTER (beneficiario_id NOT IN (SELECT id FROM beneficiario))
    FROM beneficio
    UNION ALL
    SELECT 'grants_without_crop', count(*), count(*) FILTER (tipo_cultivo IS NULL) FROM beneficio
    UNION ALL
    SELECT 'recipients_without_address', count(*),
        count(*) FILTER (direccion_id IS NULL OR direccion_id NOT IN (SELECT id FROM direccion))
    FROM beneficiario
    UNION ALL
    SELECT 'addresses_without_coordinates', count(*),
        count(*) FILTER (coordenada_x IS NULL OR coordenada_y IS NULL)
    FROM direccion
    UNION ALL
    SELECT 'memberships_without_recipient', count(*),
        count(*) FILTER (beneficiario_id NOT IN (SELECT id FROM beneficiario))
    FROM beneficiario_asociacion
)
SELECT *, violations = 0 AS passed FROM checks
