WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
words AS (
    SELECT is_item, id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
),
onward AS (
    SELECT is_item, id, total, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
),
windows AS (
    SELECT id AS item_id, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM onward
    WHERE is_item AND len(run) = least(total, 13)
),
phrases AS (
    SELECT id, place, array_to_string(run[:size], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run)
    WHERE NOT is_item
),
hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (phrase)
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
