-- Place, date and value rows of every accepted series of the latest run (national fallback for single-level files).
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
, trimmed AS (
    SELECT code, regexp_replace(name, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM cat
), marked AS (
    SELECT code, t,
           CASE WHEN regexp_matches(t, '(?i)inativa') THEN 'inativa'
                WHEN regexp_matches(t, '(?i)descontinuada') THEN 'descontinuada'
                WHEN regexp_matches(t, '(?i)descontinuado') THEN 'descontinuado'
                WHEN regexp_matches(t, '(?i)discontinued') THEN 'discontinued'
                WHEN regexp_matches(t, '(?i)descontinued') THEN 'descontinued'
                WHEN regexp_matches(t, '(?i)inactive') THEN 'inactive' END AS marker
    FROM trimmed
), unmarked AS (
    SELECT code, marker,
           CASE marker WHEN 'inativa' THEN regexp_replace(t, '(?i)inativa', '', 'g')
                       WHEN 'descontinuada' THEN regexp_replace(t, '(?i)descontinuada', '', 'g')
                       WHEN 'descontinuado' THEN regexp_replace(t, '(?i)descontinuado', '', 'g')
                       WHEN 'discontinued' THEN regexp_replace(t, '(?i)discontinued', '', 'g')
                       WHEN 'descontinued' THEN regexp_replace(t, '(?i)descontinued', '', 'g')
                       WHEN 'inactive' THEN regexp_replace(t, '(?i)inactive', '', 'g')
                       ELSE t END AS t
    FROM marked
), underscored AS (
    SELECT code, marker,
           regexp_replace(regexp_replace(t, '[^A-Za-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '_', 'g') AS t
    FROM unmarked
), variables AS (
    SELECT code,
           regexp_replace(lower(regexp_replace(CASE WHEN marker IS NULL THEN t ELSE t || '_' || marker END,
                                               '_+', '_', 'g')), '^_+|_+$', '', 'g') AS variable
    FROM underscored
), states AS (
    SELECT CASE WHEN regexp_full_match(local_key, '[0-9]+') THEN coalesce(nullif(ltrim(local_key, '0'), ''), '0')
                ELSE local_key END AS k, place_id
    FROM place_ids WHERE kind = 'state'
), gazetteer AS (
    SELECT CAST(id AS VARCHAR) AS k, regexp_replace(lower(strip_accents(nome)), '[^a-z0-9]', '', 'g') AS nk
    FROM localities WHERE collection = 'municipios'
), cities AS (
    SELECT g.k, c.place_id
    FROM gazetteer g
    LEFT JOIN (SELECT regexp_replace(lower(strip_accents(local_key)), '[^a-z0-9]', '', 'g') AS nk, place_id
               FROM place_ids WHERE kind = 'city') c ON g.nk = c.nk
), routed AS (
    SELECT a.code, l.nivnome, left(l.valdata, 10) AS date, l.valvalor AS value,
           CASE WHEN NOT a.multi THEN 'national' WHEN l.nivnome = 'Estados' THEN 'state'
                WHEN l.nivnome = 'Municípios' THEN 'city' END AS route,
           CASE WHEN regexp_full_match(l.tercodigo, '[0-9]+') THEN coalesce(nullif(ltrim(l.tercodigo, '0'), ''), '0')
                ELSE l.tercodigo END AS k
    FROM lines l JOIN accepted a USING (file_name)
), resolved AS (
    SELECT r.*, 'BRA' AS entity FROM routed r WHERE route = 'national'
    UNION ALL
    SELECT r.*, s.place_id AS entity FROM routed r LEFT JOIN states s ON r.k = s.k WHERE route = 'state'
    UNION ALL
    SELECT r.*, c.place_id AS entity FROM routed r LEFT JOIN cities c ON r.k = c.k WHERE route = 'city'
)
SELECT CASE WHEN route = 'national' THEN r.code || '.csv' ELSE r.nivnome || '_' || r.code || '.csv' END AS file_name,
       r.code, CASE WHEN route = 'national' THEN 'Country' ELSE r.nivnome END AS level, v.variable,
       CASE WHEN route = 'national' THEN 'place' ELSE 'wikidataId' END AS entity_column,
       r.entity, r.date, r.value
FROM resolved r JOIN variables v USING (code)
WHERE r.entity IS NOT NULL AND r.entity <> '' AND r.date IS NOT NULL AND r.date <> '' AND r.value IS NOT NULL
