WITH $staples
SELECT line AS program, count(DISTINCT beneficiario_id) AS recipients, count(id) AS grants,
    coalesce(sum(value) FILTER (is_input OR s.program = 'MECANIZACION'), 0) AS amount,
    coalesce(count(id) / nullif(recipients, 0), 0) AS grants_per_recipient
FROM (VALUES ('SEMILLAS'), ('FERTILIZANTES'), ('MECANIZACION'), ('TOTAL')) AS lines (line)
LEFT JOIN staples s ON line IN (s.program, 'TOTAL')
GROUP BY line
