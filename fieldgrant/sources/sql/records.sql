-- records: every feed record with `cell`, a map from header name to the cell under it.
unquoted AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)
        ] END
        FOR text IN [header, line]
    ] AS parts
    FROM feed_records
),
split AS (
    SELECT *, [$trim(name) FOR name IN parts[1]] AS names, parts[2] AS cells FROM unquoted
),
records AS MATERIALIZED (
    SELECT record_id AS id, feed, file_name, received_at,
        coalesce(len(names) = len(cells), false) AS well_formed,
        len([c FOR c IN cells IF $trim(c) <> '']) = 0 AS is_blank,
        map_from_entries([(n, cells[list_position(names, n)]) FOR n IN list_distinct(names)]) AS cell
    FROM split
)
