-- rice_programs: investment and saving of the three programs' processed rice deliveries.
rice_seeds AS (SELECT * FROM stg_semilla WHERE processed AND upper(trim(cultivo, ' ')) = 'ARROZ'),
rice_area AS (SELECT coalesce(sum(hectarias_beneficiadas), 0) AS hectares FROM rice_seeds),
rice_figures AS (
    SELECT 'SEMILLAS' AS program, count(*) AS deliveries,
        coalesce(sum(hectarias_beneficiadas), 0) AS hectares,
        coalesce(sum(entrega), 0)::DECIMAL(38, 2) AS units,
        coalesce(sum(precio_unitario::DECIMAL(20, 2) * entrega), 0) AS investment,
        coalesce(avg(precio_unitario), 0) AS paid_price, 1.20 * paid_price AS market_price
    FROM rice_seeds
    WHERE precio_unitario > 0
    UNION ALL
    SELECT 'FERTILIZANTES', count(*), coalesce(sum(hectareas), 0), count(*),
        coalesce(sum(precio_kit), 0), coalesce(avg(precio_kit), 0) AS paid, 1.15 * paid
    FROM stg_fertilizante
    WHERE processed AND upper(trim(cultivo, ' ')) = 'ARROZ' AND precio_kit > 0
    UNION ALL
    SELECT 'MECANIZACION', count(*), coalesce(sum(hectareas_beneficiadas), 0) AS area, area,
        200 * area, 0, 200
    FROM stg_mecanizacion
    WHERE processed AND upper(trim(cultivo, ' ')) = 'ARROZ'
),
rice_programs AS (
    SELECT *, units * (market_price - paid_price) AS saving,
        100 * saving / nullif(sum(saving) OVER (), 0) AS contribution_pct,
        100 * hectares / nullif((FROM rice_area), 0) AS coverage_pct
    FROM rice_figures
)
