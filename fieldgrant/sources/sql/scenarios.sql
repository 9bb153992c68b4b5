-- scenarios: each subsidy design with what it pays and leaves per hectare of each of its crops.
$grants, $budgets,
shares (scenario, categoria, share) AS (
    VALUES ('solo_semillas', 'SEMILLA', 1.0),
        ('semillas_fertilizantes', 'SEMILLA', 1.0), ('semillas_fertilizantes', 'FERTILIZANTE', 0.5),
        ('programa_completo', 'SEMILLA', 1.0), ('programa_completo', 'FERTILIZANTE', 0.7),
        ('programa_completo', 'FITOSANITARIO', 0.5), ('solo_fertilizantes', 'FERTILIZANTE', 1.0)
),
designs AS (
    SELECT b.*, scenario,
        (SELECT coalesce(sum(i.cost * s.share), 0) FROM items i JOIN shares s USING (categoria)
            WHERE i.crop = b.crop AND i.subsidiable AND s.scenario = n.scenario) AS direct_saving,
        (SELECT coalesce(sum(area), 0) FROM grants
            WHERE program = 'SEMILLAS' AND tipo_cultivo = b.crop) AS hectares
    FROM budgets b
    JOIN (SELECT DISTINCT scenario FROM shares) n
        ON b.crop = 'MAIZ' OR (b.crop = 'ARROZ' AND scenario <> 'solo_fertilizantes')
),
scenarios AS (SELECT *, 1.205 * (direct_ha - direct_saving) AS new_total FROM designs)
