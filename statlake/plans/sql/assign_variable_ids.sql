-- Variable ID of every catalog name; the white-space class is the set of characters Python's isspace accepts.
WITH trimmed AS (
    SELECT row_pos, code, name, regexp_replace(name, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
    FROM series_catalog
), marked AS (
    SELECT *,
           CASE
                WHEN regexp_matches(trimmed, '(?i)inativa') THEN 'inativa'
                WHEN regexp_matches(trimmed, '(?i)descontinuada') THEN 'descontinuada'
                WHEN regexp_matches(trimmed, '(?i)descontinuado') THEN 'descontinuado'
                WHEN regexp_matches(trimmed, '(?i)discontinued') THEN 'discontinued'
                WHEN regexp_matches(trimmed, '(?i)descontinued') THEN 'descontinued'
                WHEN regexp_matches(trimmed, '(?i)inactive') THEN 'inactive'
           END AS marker
    FROM trimmed
), cleaned AS (
    SELECT row_pos, code, name, marker,
           regexp_replace(
               regexp_replace(
                   CASE marker
                WHEN 'inativa' THEN regexp_replace(trimmed, '(?i)inativa', '', 'g')
                WHEN 'descontinuada' THEN regexp_replace(trimmed, '(?i)descontinuada', '', 'g')
                WHEN 'descontinuado' THEN regexp_replace(trimmed, '(?i)descontinuado', '', 'g')
                WHEN 'discontinued' THEN regexp_replace(trimmed, '(?i)discontinued', '', 'g')
                WHEN 'descontinued' THEN regexp_replace(trimmed, '(?i)descontinued', '', 'g')
                WHEN 'inactive' THEN regexp_replace(trimmed, '(?i)inactive', '', 'g')
                       ELSE trimmed END,
                   '[^A-Za-z0-9\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
               '[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '_', 'g') AS underscored
    FROM marked
)
SELECT row_pos, code, name,
       trim(regexp_replace(lower(underscored || CASE WHEN marker IS NULL THEN '' ELSE '_' || marker END),
                           '_+', '_', 'g'), '_') AS variable
FROM cleaned
