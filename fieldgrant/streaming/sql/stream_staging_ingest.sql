WITH $sheets
SELECT feed, file_name, count(*) AS records, count(*) FILTER (class = 'staged') AS staged,
    count(*) FILTER (class IN ('malformed', 'rejected')) AS quarantined,
    count(*) FILTER (class = 'blank') AS dropped, max(received_at) AS last_received
FROM sheets
GROUP BY ALL
