-- Per source, the newest finished run and its inventory rows.
WITH best AS (
    SELECT source, max(snapshot) FILTER (WHERE NOT starts_with(snapshot, 'tmp_')) AS snapshot
    FROM landed_files
    GROUP BY source
)
SELECT b.source, b.snapshot, CAST(count(l.file_name) AS BIGINT) AS n_files
FROM best b
LEFT JOIN landed_files l ON l.source = b.source AND l.snapshot = b.snapshot
GROUP BY b.source, b.snapshot
