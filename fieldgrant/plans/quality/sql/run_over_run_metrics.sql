WITH $grants,
runs AS (
    SELECT run, count(DISTINCT beneficiario_id)::DECIMAL(38, 2) AS persons,
        count(DISTINCT beneficiario_id) FILTER (program = 'SEMILLAS') AS seed_recipients,
        count(*) FILTER (program = 'SEMILLAS') AS seed_grants,
        coalesce(sum(monto) FILTER (program = 'SEMILLAS'), 0) AS seed_amount,
        coalesce(sum(area) FILTER (program = 'SEMILLAS'), 0) AS seed_hectares
    FROM (VALUES ('baseline'), ('current')) AS r (run)
    LEFT JOIN grants ON run = 'current' OR created_at < '2025-01-01'
    GROUP BY run
)
SELECT metric, max(value) FILTER (run = 'baseline') AS baseline_value,
    max(value) FILTER (run = 'current') AS current_value, current_value - baseline_value AS delta,
    100 * delta / nullif(baseline_value, 0) AS delta_pct
FROM (UNPIVOT runs ON COLUMNS(* EXCLUDE (run)) INTO NAME metric VALUE value)
GROUP BY metric
