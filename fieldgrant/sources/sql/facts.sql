-- facts: the seed and fertilizer grants that resolve against all dimensions.
$grants, $places, $main_organizations,
facts AS (
    SELECT g.*, r.cedula, r.direccion_id, c.codigo,
        coalesce(p.provincia, 'NO ESPECIFICADO') AS provincia,
        coalesce(o.organization, 'SIN ORGANIZACIÓN') AS organizacion
    FROM grants g
    JOIN catalogo_cultivos c ON c.codigo = upper(
        CASE WHEN program = 'SEMILLAS' THEN tipo_cultivo ELSE $trim(tipo_cultivo) END)
    JOIN beneficiario r ON r.id = g.beneficiario_id
    JOIN places p ON p.id = r.direccion_id
    LEFT JOIN main_organizations o ON o.beneficiario_id = r.id
    WHERE is_input AND fecha_entrega IS NOT NULL
)
