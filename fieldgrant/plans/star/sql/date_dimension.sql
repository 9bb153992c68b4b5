-- Without tiempo_key.
WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(fecha_entrega)), 1, 1),
        make_date(year(max(fecha_entrega)), 12, 31), INTERVAL 1 DAY))::DATE AS fecha
    FROM beneficio
)
SELECT fecha, day(fecha) AS dia, dayofweek(fecha) AS dia_semana, dayname(fecha) AS nombre_dia,
    weekofyear(fecha) AS semana, month(fecha) AS mes, monthname(fecha) AS nombre_mes,
    monthname(fecha)[1:3] AS mes_abrev, quarter(fecha) AS trimestre,
    'Q' || quarter(fecha) AS nombre_trimestre, year(fecha) AS anio,
    strftime(fecha, '%Y-%m') AS anio_mes, dayofweek(fecha) IN (0, 6) AS es_fin_semana
FROM days
