WITH RECURSIVE $deliveries,
members AS (
    SELECT source, id, nullif($tidy(name), 'NULL') AS name,
        nullif(nullif(regexp_extract($tidy(cedula), '^[0-9]{10}$'), ''), '9999999999') AS cedula
    FROM deliveries
),
links AS (
    SELECT cedula AS a, 'name ' || name AS b FROM members
    UNION SELECT 'name ' || name, cedula FROM members
),
reach (origin, node) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT origin, b FROM reach JOIN links ON a = node WHERE b IS NOT NULL
),
clustered AS (
    SELECT members.*, coalesce(root, source || id) AS cluster
    FROM members
    LEFT JOIN (SELECT origin, min(node) AS root FROM reach GROUP BY origin)
        ON origin = coalesce(cedula, 'name ' || name)
),
clusters AS (
    SELECT cluster, min(source) AS cluster_source, arg_min(id, (source, id)) AS cluster_id,
        count(*) AS cluster_rows, count(DISTINCT cedula) AS cluster_cedulas
    FROM clustered
    GROUP BY cluster
)
SELECT source, id, clusters.* EXCLUDE (cluster) FROM clustered JOIN clusters USING (cluster)
