-- Lines of accepted single-level series as national rows, nothing dropped.
WITH run AS (
    SELECT max(snapshot) AS s FROM landed_files WHERE source = 'series' AND NOT starts_with(snapshot, 'tmp_')
), files AS (
    SELECT file_name, regexp_extract(file_name, 'values/(.+)\.csv', 1) AS code, max(header) AS header
    FROM landed_files
    WHERE source = 'series' AND snapshot = (SELECT s FROM run) AND regexp_full_match(file_name, 'values/.+\.csv')
    GROUP BY file_name
), cat AS (
    SELECT code, name, theme_code FROM series_catalog
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_pos) = 1
), th AS (
    SELECT id, name FROM series_themes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_pos) = 1
), checked AS (
    SELECT f.file_name, f.code, f.header,
           CASE WHEN f.header IS NULL THEN 'unreadable'
                WHEN NOT (list_contains(f.header, 'VALDATA') AND list_contains(f.header, 'VALVALOR'))
                    THEN 'missing_columns'
                WHEN c.code IS NULL THEN 'no_catalog'
                WHEN th.id IS NULL THEN 'no_theme' END AS reason
    FROM files f LEFT JOIN cat c USING (code) LEFT JOIN th ON th.id = c.theme_code
), lines AS (
    SELECT * FROM series_rows WHERE snapshot = (SELECT s FROM run)
), levels AS (
    SELECT DISTINCT file_name, nivnome FROM lines
), level_counts AS (
    SELECT file_name, count(*) AS n FROM levels GROUP BY file_name
), accepted AS (
    SELECT c.file_name, c.code, list_contains(c.header, 'NIVNOME') AND coalesce(n.n, 0) > 1 AS multi
    FROM checked c LEFT JOIN level_counts n USING (file_name)
    WHERE c.reason IS NULL
)
SELECT a.code, l.line_no, 'BRA' AS entity, left(l.valdata, 10) AS date, l.valvalor AS value
FROM lines l JOIN accepted a USING (file_name)
WHERE NOT a.multi
