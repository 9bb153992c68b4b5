WITH judged AS (FROM stg_semilla), $lenient_verdicts, $strict_verdicts,
verdicts AS (
    SELECT anio, len(s.errors) = 0 AS is_strict, len(l.errors) = 0 AS is_lenient
    FROM strict_verdicts s JOIN lenient_verdicts l USING (id)
)
SELECT anio AS year, count(*) AS row_count, count(*) FILTER (is_strict) AS strictly_valid,
    count(*) FILTER (is_lenient) AS leniently_valid,
    count(*) FILTER (is_lenient AND NOT is_strict) AS recovered,
    count(*) FILTER (is_strict AND NOT is_lenient) AS newly_rejected,
    100 * strictly_valid / row_count AS strict_pct, 100 * leniently_valid / row_count AS lenient_pct
FROM verdicts
GROUP BY anio
