-- Distinct levels (null counted once) per readable series file of the latest series run.
WITH run AS (
    SELECT max(snapshot) AS s FROM landed_files WHERE source = 'series'
), files AS (
    SELECT file_name, max(header) AS header
    FROM landed_files
    WHERE source = 'series' AND snapshot = (SELECT s FROM run) AND regexp_full_match(file_name, 'values/.+\.csv')
    GROUP BY file_name
), levels AS (
    SELECT file_name, count(DISTINCT nivnome) + max(CASE WHEN nivnome IS NULL THEN 1 ELSE 0 END) AS n
    FROM series_rows
    WHERE snapshot = (SELECT s FROM run)
    GROUP BY file_name
)
SELECT regexp_extract(f.file_name, 'values/(.+)\.csv', 1) AS code,
       CAST(CASE WHEN list_contains(f.header, 'NIVNOME') THEN coalesce(l.n, 0) ELSE 0 END AS BIGINT) AS n_levels,
       list_contains(f.header, 'NIVNOME') AND coalesce(l.n, 0) > 1 AS multi_level
FROM files f
LEFT JOIN levels l USING (file_name)
WHERE f.header IS NOT NULL
