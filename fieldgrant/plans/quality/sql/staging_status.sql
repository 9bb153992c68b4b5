WITH $deliveries
SELECT source, count(id) AS total, count(*) FILTER (d.processed) AS processed,
    count(*) FILTER (NOT d.processed) AS pending, count(error_message) AS errors,
    coalesce(100 * avg((error_message IS NULL)::INT) FILTER (d.processed), 0) AS success_pct,
    count(*) FILTER (NOT d.processed AND (cedula IS NULL OR length($trim(cedula)) < 8))
        AS pending_bad_ids,
    count(*) FILTER (NOT d.processed AND (name IS NULL OR lower($trim(name)) IN ('', 'none', 'null')))
        AS pending_no_name
FROM sources LEFT JOIN deliveries d USING (source)
GROUP BY source
