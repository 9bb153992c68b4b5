-- main_organizations: the alphabetically first association of each member.
main_organizations AS (
    SELECT beneficiario_id, min(asociacion) AS organization
    FROM beneficiario_asociacion
    GROUP BY ALL
)
