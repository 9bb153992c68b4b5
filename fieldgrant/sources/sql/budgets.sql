-- items: the cost matrix, one row per item. budgets: its totals per crop and hectare.
items AS (
    SELECT crop, line, item.*, coalesce(item.cantidad::DECIMAL(20, 2) * item.precio_unitario, 0) AS cost
    FROM (
        SELECT cultivo AS crop, unnest(rubros) AS item, generate_subscripts(rubros, 1)::INT AS line
        FROM matriz_costos
    )
),
budgets AS (
    SELECT m.cultivo AS crop, m.total_declarado, m.tolerancia,
        m.rendimiento * m.precio_venta::DECIMAL(20, 2) AS income,
        coalesce(sum(i.cost), 0) AS cost_ha,
        coalesce(sum(i.cost) FILTER (i.tipo_costo = 'DIRECTO'), 0) AS direct_ha
    FROM matriz_costos m
    LEFT JOIN items i ON i.crop = m.cultivo
    GROUP BY ALL
)
