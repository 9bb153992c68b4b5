WITH first_numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(split_part(c, ' ', 1), '[0-9]+(\.[0-9]*)?')
            THEN split_part(c, ' ', 1) ELSE c END
        FOR c IN [coordenada_x, coordenada_y]
    ] AS firsts
    FROM direccion
),
converted AS (
    SELECT *, [
        CASE WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]*)?') THEN $decimal(bare, 15, 2) END
        FOR bare IN [
            CASE WHEN regexp_matches(c, '[0-9]\.?[A-Z]')
                THEN regexp_replace(c, '[^0-9.]', '', 'g') ELSE c END
            FOR c IN firsts
        ]
    ] AS numbers
    FROM first_numbers
)
SELECT id, canton, parroquia, recinto_comuna_sector,
    numbers[1] AS coordenada_x, numbers[2] AS coordenada_y
FROM converted
