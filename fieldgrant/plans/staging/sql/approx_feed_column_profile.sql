-- approx_distinct is exact here; the job's estimate has to come close to it.
WITH $records,
entries AS (SELECT feed, unnest(map_entries(cell), recursive := true) FROM records WHERE well_formed),
contents AS (
    SELECT feed, key AS column_name,
        CASE WHEN $trim(value) NOT IN ('', 'nan', 'NaN', 'None') THEN $trim(value) END AS content
    FROM entries
)
SELECT feed, column_name, count(*) AS cells, count(content) AS filled,
    count($numeral(content)) AS numerals,
    CASE WHEN filled = 0 THEN 'empty' WHEN numerals = filled THEN 'number' ELSE 'text' END
        AS inferred_type,
    count(DISTINCT content) AS approx_distinct
FROM contents
GROUP BY feed, column_name
