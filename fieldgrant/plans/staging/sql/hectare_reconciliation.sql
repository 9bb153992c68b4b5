WITH $sheets,
sides AS (
    SELECT $double(cell['HECTAREAS']) AS source,
        CASE WHEN class = 'staged' THEN $decimal(cell['HECTAREAS'], 10, 2) END::DOUBLE AS target
    FROM sheets
    WHERE feed = 'SEMILLAS' AND well_formed
)
SELECT count(source) AS source_count, count(target) AS target_count,
    sum(source) AS source_sum, sum(target) AS target_sum,
    avg(source) AS source_mean, avg(target) AS target_mean,
    min(source) AS source_min, min(target) AS target_min,
    max(source) AS source_max, max(target) AS target_max,
    count(source) FILTER (target IS NULL) AS lost, count(*) FILTER (source <> target) AS changed,
    lost = 0 AND changed = 0 AND coalesce(
        abs(source_sum - target_sum) < 0.01 AND abs(source_mean - target_mean) < 0.01, true) AS ok
FROM sides
