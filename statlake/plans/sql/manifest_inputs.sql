-- uses: split_by_level
-- One input entry per kept slice: its file, the first catalog line's URL and the entity type of its level.
WITH kept AS (
    SELECT code, level, file_name FROM split_by_level WHERE supported
), first_line AS (
    SELECT code, source_url FROM series_catalog
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_pos) = 1
)
SELECT k.file_name AS input_file, k.code, f.source_url AS provenance,
       CASE WHEN k.level IN ('Brasil', 'Country') THEN 'Country'
            WHEN k.level = 'Estados' THEN 'AdministrativeArea1'
            WHEN k.level = 'Municípios' THEN 'City' END AS entity_type
FROM kept k LEFT JOIN first_line f ON f.code = k.code
