WITH $clean_fertilizer,
repaired AS (
    SELECT *, [
        CASE WHEN $double(r) <= 999999999 THEN $double(r) END
        FOR r IN [
            CASE WHEN instr(c, '.') > 11 THEN c[1:(instr(c, '.') - 1) // 2] || c[instr(c, '.'):]
                ELSE c END
            FOR c IN [coord_x, coord_y]
        ]
    ] AS v
    FROM clean_fertilizer
)
SELECT canton, parroquia, recinto, arg_min(v[1], id) FILTER (v[1] IS NOT NULL) AS x,
    arg_min(v[2], id) FILTER (v[2] IS NOT NULL) AS y, count(*) AS deliveries
FROM repaired
WHERE canton IS NOT NULL
GROUP BY ALL
