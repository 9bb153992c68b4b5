WITH repaired AS (
    SELECT id, [
        CASE WHEN $double(c) >= 1e10 THEN try_cast(printf('%f', $double(c))[1:8] AS DOUBLE) / 100
            ELSE $double(c) END
        FOR c IN [coordenada_x, coordenada_y]
    ] AS v
    FROM stg_semilla
)
SELECT id,
    CASE WHEN (v[1] > -82 AND v[1] < -75) OR (v[1] > 500000 AND v[1] < 800000) THEN v[1] END AS x,
    CASE WHEN (v[2] > -5 AND v[2] < 2) OR (v[2] > 9700000 AND v[2] < 10100000) THEN v[2] END AS y
FROM repaired
