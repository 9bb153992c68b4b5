-- approx_recipients is exact here; the job's estimate has to come close to it.
WITH $grants
SELECT coalesce(program, 'all') AS program, coalesce(campaign, 'all') AS year, count(*) AS grants,
    count(DISTINCT beneficiario_id) AS approx_recipients
FROM (SELECT *, coalesce(anio_beneficio::TEXT, 'unknown') AS campaign FROM grants)
GROUP BY CUBE (program, campaign)
