WITH $deliveries
SELECT source,
    CASE WHEN x IS NULL THEN 'missing' WHEN east IS NULL THEN 'non_numeric'
        WHEN east BETWEEN -82 AND -75 OR east BETWEEN 500000 AND 800000 THEN 'valid'
        ELSE 'out_of_range' END AS x_status,
    CASE WHEN y IS NULL THEN 'missing' WHEN north IS NULL THEN 'non_numeric'
        WHEN north BETWEEN -5 AND 2 OR north BETWEEN 9700000 AND 10100000 THEN 'valid'
        ELSE 'out_of_range' END AS y_status,
    count(*) AS row_count, count(error_message) AS failed_rows
FROM (SELECT *, $double(x) AS east, $double(y) AS north FROM deliveries)
WHERE source <> 'stg_plantas'
GROUP BY ALL
