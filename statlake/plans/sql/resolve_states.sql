-- State-level lines of the latest series run joined to the state crosswalk on normalised codes.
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
    WHERE r.snapshot = (SELECT s FROM run) AND r.nivnome = 'Estados'
), cw AS (
    SELECT place_id,
           CASE WHEN regexp_full_match(local_key, '[0-9]+') THEN coalesce(nullif(ltrim(local_key, '0'), ''), '0')
                ELSE local_key END AS k
    FROM place_ids WHERE kind = 'state'
)
SELECT l.file_name, l.line_no, l.tercodigo, cw.place_id AS entity
FROM lines l LEFT JOIN cw ON l.k = cw.k
