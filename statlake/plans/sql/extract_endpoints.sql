-- Paged GET endpoints without authentication from the landed API specs; the first spec listing a path wins.
WITH specs AS (
    SELECT response_id, CAST(body AS JSON) AS doc
    FROM responses
    WHERE source = 'saude_api' AND endpoint IS NULL AND json_valid(body)
), paths AS (
    SELECT response_id, doc -> '$.paths' AS paths, unnest(json_keys(doc -> '$.paths')) AS endpoint
    FROM specs
    WHERE json_type(doc -> '$.paths') = 'OBJECT'
), gets AS (
    SELECT response_id, endpoint, json_extract(paths, '$."' || endpoint || '"') -> '$.get' AS get
    FROM paths
    WHERE NOT contains(endpoint, '{')
), eligible AS (
    SELECT response_id, endpoint,
           coalesce(json_extract_string(get, '$.summary'), '') AS summary,
           CASE WHEN json_exists(get, '$.tags') THEN json_extract_string(get, '$.tags[0]') ELSE 'Unknown' END AS tag
    FROM gets
    WHERE json_type(get) = 'OBJECT'
      AND NOT json_exists(get, '$.security')
      AND list_contains(coalesce(json_extract_string(get, '$.parameters[*].name'), []), 'limit')
      AND list_contains(coalesce(json_extract_string(get, '$.parameters[*].name'), []), 'offset')
)
SELECT endpoint, summary, tag, CAST(100 AS INTEGER) AS "limit"
FROM eligible
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY response_id) = 1
