WITH $rice_efficiency
SELECT a.investment, a.saving, a.efficiency, a.grade, a.deliveries, a.rice_hectares,
    a.improvement_pct, a.saving - b.saving AS mechanization_saving,
    100 * (a.efficiency - b.efficiency) / nullif(b.efficiency, 0) AS mechanization_gain_pct
FROM rice_efficiency a
JOIN rice_efficiency b ON a.scenario = 'with_mechanization' AND b.scenario = 'without_mechanization'
