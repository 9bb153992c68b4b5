-- The result of queries.source_divergence, with every group holding every term of its language.
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
),
occurrences AS (
    SELECT doc_id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
vocabulary AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT doc_id) >= 3
),
shares AS (
    SELECT lang, source, term, q, count(doc_id) AS uses,
        1 + 1000000000::HUGEINT * (count(doc_id) + 1)
            // sum(count(doc_id) + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN vocabulary USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
),
costs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN costs USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
