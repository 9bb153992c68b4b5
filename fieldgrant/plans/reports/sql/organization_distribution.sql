WITH $grants, $main_organizations,
assigned AS (
    SELECT grants.*, coalesce(organization, 'SIN ORGANIZACIÓN') AS organization
    FROM grants LEFT JOIN main_organizations USING (beneficiario_id)
),
leaders AS (
    SELECT organization, (row_number() OVER (ORDER BY sum(monto) DESC, organization))::INT
        AS top_position
    FROM assigned
    WHERE is_input AND monto IS NOT NULL AND organization <> 'SIN ORGANIZACIÓN'
    GROUP BY organization
    QUALIFY top_position <= 10
),
cells AS (
    SELECT program, organization, count(*) AS grants, count(DISTINCT beneficiario_id) AS recipients,
        sum(monto) AS amount, count(monto) AS priced
    FROM assigned
    GROUP BY ALL
)
SELECT cells.* EXCLUDE (priced), $cents(amount, priced) AS mean_amount, top_position
FROM cells LEFT JOIN leaders USING (organization)
