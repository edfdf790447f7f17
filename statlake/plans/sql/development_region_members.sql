-- One row per member municipality of each integrated development region, in list order.
WITH regions AS (
    SELECT id, nome, members, generate_subscripts(members, 1) AS i
    FROM localities
    WHERE collection = 'regioes-integradas'
)
SELECT id AS region_id, nome AS region_nome, CAST(i - 1 AS BIGINT) AS position,
       CAST(members[i].id AS VARCHAR) AS municipality_id, members[i].nome AS municipality_nome
FROM regions
WHERE members[i] IS NOT NULL
