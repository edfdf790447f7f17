-- uses: split_by_level, harmonize_series
-- Rows, places and date range of every kept slice; slices whose rows were all dropped count zero.
SELECT s.file_name,
       CAST(count(h.file_name) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT h.entity) AS BIGINT) AS n_entities,
       CAST(count(DISTINCT h.date) AS BIGINT) AS n_dates,
       min(h.date) AS min_date,
       max(h.date) AS max_date
FROM split_by_level s LEFT JOIN harmonize_series h ON h.file_name = s.file_name
WHERE s.supported
GROUP BY s.file_name
