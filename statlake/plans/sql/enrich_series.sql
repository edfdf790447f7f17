-- First catalog row and first theme row of each landed series of the latest run.
WITH run AS (
    SELECT max(snapshot) AS s FROM landed_files WHERE source = 'series'
), codes AS (
    SELECT DISTINCT regexp_extract(file_name, 'values/(.+)\.csv', 1) AS code
    FROM landed_files
    WHERE source = 'series' AND snapshot = (SELECT s FROM run) AND regexp_full_match(file_name, 'values/.+\.csv')
), cat AS (
    SELECT code, name, theme_code, comment
    FROM series_catalog
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_pos) = 1
), th AS (
    SELECT id, name
    FROM series_themes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_pos) = 1
)
SELECT c.code, c.name, c.theme_code, th.name AS theme, c.comment AS description
FROM cat c
JOIN codes USING (code)
JOIN th ON th.id = c.theme_code
