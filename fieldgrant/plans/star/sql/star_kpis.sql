WITH $grants, $places,
people AS (
    SELECT count(*) AS persons, count(*) FILTER (got_seeds) AS seeded,
        coalesce(sum(hectarias_totales), 0) AS farm_hectares, count(telefono) AS phones,
        count(nullif(genero, 'NO ESPECIFICADO')) AS genders, count(fecha_nacimiento) AS ages,
        count(hectarias_totales) FILTER (got_seeds) AS areas,
        count(*) FILTER (got_seeds AND id IN (SELECT beneficiario_id FROM beneficiario_asociacion))
            AS members
    FROM (
        SELECT *, id IN (SELECT beneficiario_id FROM grants WHERE program = 'SEMILLAS') AS got_seeds
        FROM beneficiario
    )
)
SELECT persons, (SELECT count(*) FROM direccion) AS places, (SELECT count(*) FROM grants) AS grants,
    (SELECT count(DISTINCT asociacion) FROM beneficiario_asociacion) AS organizations,
    seeded AS seed_recipients,
    (SELECT count(*) FROM (SELECT 1 FROM grants GROUP BY beneficiario_id HAVING count(*) > 1))
        AS repeat_recipients,
    farm_hectares, (SELECT coalesce(sum(monto), 0) FROM grants) AS amount,
    (SELECT coalesce(avg(monto), 0) FROM grants WHERE monto > 0) AS mean_positive_amount,
    (SELECT count(DISTINCT provincia) FROM places) AS provinces,
    $cents(100 * seeded, persons)::DECIMAL(5, 2) AS pct_seed,
    $cents(100 * phones, persons)::DECIMAL(5, 2) AS pct_phone,
    $cents(100 * genders, persons)::DECIMAL(5, 2) AS pct_gender,
    $cents(100 * ages, persons)::DECIMAL(5, 2) AS pct_age,
    $cents(100 * areas, seeded)::DECIMAL(5, 2) AS pct_with_area,
    $cents(100 * members, seeded)::DECIMAL(5, 2) AS pct_with_organization
FROM people
