-- uses: split_by_level
-- Per supported multi-level slice: its lines, those whose code reaches no place ID, and their distinct codes.
WITH run AS (
    SELECT max(snapshot) AS s FROM landed_files WHERE source = 'series' AND NOT starts_with(snapshot, 'tmp_')
), slices AS (
    SELECT 'values/' || code || '.csv' AS source_file, level, file_name
    FROM split_by_level
    WHERE multi_level AND supported
), lines AS (
    SELECT s.file_name, r.nivnome, r.tercodigo, CASE WHEN regexp_full_match(r.tercodigo, '[0-9]+') THEN coalesce(nullif(ltrim(r.tercodigo, '0'), ''), '0') ELSE r.tercodigo END AS k
    FROM series_rows r JOIN slices s ON s.source_file = r.file_name AND s.level = r.nivnome
    WHERE r.snapshot = (SELECT s FROM run)
), state_keys AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(local_key, '[0-9]+') THEN coalesce(nullif(ltrim(local_key, '0'), ''), '0') ELSE local_key END AS k
    FROM place_ids
    WHERE kind = 'state' AND place_id IS NOT NULL
), city_keys AS (
    SELECT DISTINCT CAST(g.id AS VARCHAR) AS k
    FROM localities g
    JOIN place_ids c
      ON regexp_replace(lower(strip_accents(c.local_key)), '[^a-z0-9]', '', 'g')
         = regexp_replace(lower(strip_accents(g.nome)), '[^a-z0-9]', '', 'g')
    WHERE g.collection = 'municipios' AND c.kind = 'city' AND c.place_id IS NOT NULL
), marked AS (
    SELECT l.file_name, l.tercodigo,
           CASE WHEN l.nivnome = 'Estados' THEN l.k IN (SELECT k FROM state_keys WHERE k IS NOT NULL)
                ELSE l.k IN (SELECT k FROM city_keys WHERE k IS NOT NULL) END AS resolved
    FROM lines l
)
SELECT file_name,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(NOT coalesce(resolved, false)) AS BIGINT) AS n_unresolved,
       CAST(count(DISTINCT CASE WHEN NOT coalesce(resolved, false) THEN tercodigo END) AS BIGINT)
           AS distinct_unresolved_codes
FROM marked
GROUP BY file_name
