-- First gazetteer position (by id) whose accent-folded name equals each city probe's folded name.
WITH candidates AS (
    SELECT strip_accents(nome) AS folded, row_number() OVER (ORDER BY id) - 1 AS position
    FROM localities
    WHERE collection = 'municipios'
), firsts AS (
    SELECT folded, min(position) AS position FROM candidates WHERE folded IS NOT NULL GROUP BY folded
), probes AS (
    SELECT DISTINCT local_key AS probe FROM place_ids WHERE kind = 'city'
)
SELECT p.probe, CAST(f.position AS BIGINT) AS position
FROM probes p LEFT JOIN firsts f ON f.folded = strip_accents(p.probe)
