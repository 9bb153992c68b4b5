WITH $sheets
SELECT feed, count(class) AS records,
    count(*) FILTER (class = 'malformed') AS malformed,
    count(*) FILTER (class = 'blank') AS blank,
    count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'staged') AS staged,
    sum(staged) OVER () >= 30000 AS volume_ok
FROM (VALUES ('SEMILLAS'), ('FERTILIZANTES'), ('PLANTAS'), ('MECANIZACION')) AS feeds (feed)
LEFT JOIN sheets USING (feed)
GROUP BY feed
