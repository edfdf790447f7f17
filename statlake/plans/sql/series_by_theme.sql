-- uses: split_by_level, harmonize_series, enrich_series
-- Per catalog theme: series and kept slices, and the observation rows in them.
WITH slices AS (
    SELECT code, file_name FROM split_by_level WHERE supported
), row_counts AS (
    SELECT file_name, count(*) AS n FROM harmonize_series GROUP BY file_name
)
SELECT e.theme_code, e.theme,
       CAST(count(DISTINCT s.code) AS BIGINT) AS n_series,
       CAST(count(DISTINCT s.file_name) AS BIGINT) AS n_slices,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_rows
FROM slices s
LEFT JOIN row_counts r ON r.file_name = s.file_name
LEFT JOIN enrich_series e ON e.code = s.code
GROUP BY e.theme_code, e.theme
