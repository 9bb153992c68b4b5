WITH $deliveries,
named AS (SELECT *, coalesce($text(name), composed_name) AS full_name FROM deliveries),
judged AS (
    SELECT source, $tidy(full_name) IS NULL AS a, $tidy(canton) IS NULL AS b,
        a AND $tidy(association) IS NOT NULL AS c, area > 0 AND $tidy(crop) IS NULL AS d,
        ($tidy(x) IS NOT NULL AND ($double(x) BETWEEN -82 AND -75
            OR $double(x) BETWEEN 500000 AND 800000) IS NOT TRUE)
        OR ($tidy(y) IS NOT NULL AND ($double(y) BETWEEN -5 AND 2
            OR $double(y) BETWEEN 9700000 AND 10100000) IS NOT TRUE) AS e
    FROM named
    WHERE NOT processed
)
SELECT source, count(*) AS pending, count(*) FILTER (a) AS no_name, count(*) FILTER (b) AS no_canton,
    count(*) FILTER (c) AS association_without_name, count(*) FILTER (d) AS area_without_crop,
    count(*) FILTER (e) AS bad_coordinates, count(*) FILTER (a OR b OR c OR d OR e) AS would_fail
FROM judged
GROUP BY source
