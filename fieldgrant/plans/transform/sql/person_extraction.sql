WITH tidy AS (
    SELECT id AS first_id, $tidy(cedula) AS cedula, $tidy(nombres_apellidos) AS nombres_apellidos,
        $tidy(telefono) AS telefono, $tidy(genero) AS genero, edad,
        coalesce(hectarias_totales > 0, false) AS is_seed_recipient
    FROM stg_semilla
),
persons AS (
    SELECT *, count(*) OVER person AS deliveries
    FROM tidy
    WHERE nombres_apellidos <> 'NULL'
    WINDOW person AS (PARTITION BY coalesce(cedula, nombres_apellidos))
    QUALIFY first_id = min(first_id) OVER person
)
SELECT coalesce(cedula, nombres_apellidos) AS person_key,
    row_number() OVER (ORDER BY first_id) AS persona_id, *
FROM persons
