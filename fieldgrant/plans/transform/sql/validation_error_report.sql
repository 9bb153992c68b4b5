WITH $strict_verdicts,
invalid AS (FROM strict_verdicts WHERE len(errors) > 0),
labels AS (
    SELECT 'rule' AS kind, unnest(errors) AS label FROM invalid
    UNION ALL
    SELECT 'errors_per_row', len(errors)::TEXT FROM invalid
)
SELECT kind, label, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM invalid) AS pct_of_invalid
FROM labels
GROUP BY kind, label
