-- Municipal lines of the latest series run: code to gazetteer name, name key to every city place ID.
WITH run AS (
    SELECT max(snapshot) AS s FROM landed_files WHERE source = 'series' AND NOT starts_with(snapshot, 'tmp_')
), files AS (
    SELECT DISTINCT file_name FROM landed_files
    WHERE source = 'series' AND snapshot = (SELECT s FROM run) AND regexp_full_match(file_name, 'values/.+\.csv')
), lines AS (
    SELECT r.file_name, r.line_no, r.tercodigo,
           CASE WHEN regexp_full_match(r.tercodigo, '[0-9]+') THEN coalesce(nullif(ltrim(r.tercodigo, '0'), ''), '0')
                ELSE r.tercodigo END AS k
    FROM series_rows r JOIN files USING (file_name)
    WHERE r.snapshot = (SELECT s FROM run) AND r.nivnome = 'Municípios'
), gazetteer AS (
    SELECT CAST(id AS VARCHAR) AS k, nome,
           regexp_replace(lower(strip_accents(nome)), '[^a-z0-9]', '', 'g') AS name_key
    FROM localities
    WHERE collection = 'municipios'
), cities AS (
    SELECT place_id, regexp_replace(lower(strip_accents(local_key)), '[^a-z0-9]', '', 'g') AS name_key
    FROM place_ids
    WHERE kind = 'city'
)
SELECT l.file_name, l.line_no, l.tercodigo, g.nome, c.place_id AS entity
FROM lines l
LEFT JOIN gazetteer g ON g.k = l.k
LEFT JOIN cities c ON c.name_key = g.name_key
