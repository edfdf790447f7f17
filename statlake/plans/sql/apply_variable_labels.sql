-- Catalog series with their landed labelling answer applied when it is well formed, else catalog values.
WITH answers AS (
    SELECT regexp_extract(url, '[?&]codigo=([^&#]*)', 1) AS code, body
    FROM responses
    WHERE source = 'rotulos'
    QUALIFY row_number() OVER (PARTITION BY regexp_extract(url, '[?&]codigo=([^&#]*)', 1)
                               ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
), parsed AS (
    SELECT code, string_split(body, '|') AS fields
    FROM answers
    WHERE body IS NOT NULL AND len(string_split(body, '|')) = 3
), cat AS (
    SELECT code, name, theme_code FROM series_catalog
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_pos) = 1
), th AS (
    SELECT id, name FROM series_themes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_pos) = 1
)
SELECT c.code,
       CASE WHEN p.code IS NULL THEN c.name
            WHEN p.fields[3] = 'True' THEN '[deprecated] ' || p.fields[1]
            ELSE p.fields[1] END AS name,
       CASE WHEN p.code IS NULL THEN th.name ELSE p.fields[2] END AS category,
       p.code IS NOT NULL AS labelled
FROM cat c
LEFT JOIN parsed p ON p.code = c.code
LEFT JOIN th ON th.id = c.theme_code
