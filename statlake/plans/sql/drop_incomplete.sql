-- Lines of the latest series run with no missing field; empty text is missing, NaN is not.
WITH run AS (
    SELECT max(snapshot) AS s FROM landed_files WHERE source = 'series'
), files AS (
    SELECT DISTINCT file_name FROM landed_files
    WHERE source = 'series' AND snapshot = (SELECT s FROM run) AND regexp_full_match(file_name, 'values/.+\.csv')
)
SELECT regexp_extract(r.file_name, 'values/(.+)\.csv', 1) AS code, r.line_no, left(r.valdata, 10) AS date,
       r.valvalor AS value, r.tercodigo AS territory
FROM series_rows r
JOIN files USING (file_name)
WHERE r.snapshot = (SELECT s FROM run)
  AND r.valdata IS NOT NULL AND left(r.valdata, 10) <> '' AND r.valvalor IS NOT NULL
  AND r.tercodigo IS NOT NULL AND r.tercodigo <> ''
