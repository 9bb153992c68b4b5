WITH $staples, $budgets,
cells AS (
    SELECT crop, program, count(*) AS grants, coalesce(sum(area), 0) AS hectares,
        coalesce(sum(monto), 0) AS amount
    FROM staples
    GROUP BY ALL
),
crops AS (
    SELECT crop, (row_number() OVER (ORDER BY sum(hectares) DESC, crop))::INT AS crop_position
    FROM cells GROUP BY crop
),
programs AS (
    SELECT program,
        (row_number() OVER (ORDER BY sum(hectares) DESC, program))::INT AS program_position
    FROM cells GROUP BY program
),
components AS (
    SELECT crop, sum(cost) FILTER (categoria = 'SEMILLA') AS seed,
        sum(cost) FILTER (categoria = 'FERTILIZANTE') AS fertilizer,
        arg_min(cost, line) FILTER (concepto LIKE '%Arado%') AS ploughing
    FROM items GROUP BY crop
)
SELECT cells.*,
    coalesce(CASE program WHEN 'SEMILLAS' THEN seed WHEN 'FERTILIZANTES' THEN fertilizer
        WHEN 'MECANIZACION' THEN ploughing END, 0) AS matrix_cost_ha,
    crop_position, program_position
FROM cells JOIN crops USING (crop) JOIN programs USING (program) LEFT JOIN components USING (crop)
