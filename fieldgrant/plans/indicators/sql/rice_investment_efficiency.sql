WITH $rice_efficiency
SELECT * FROM rice_efficiency
