-- uses: read_gazetteer
-- Municipalities whose match key hits more than one city place ID in the crosswalk.
WITH cities AS (
    SELECT DISTINCT regexp_replace(lower(strip_accents(local_key)), '[^a-z0-9]', '', 'g') AS name_key, place_id
    FROM place_ids
    WHERE kind = 'city' AND local_key IS NOT NULL AND place_id IS NOT NULL
), fanout AS (
    SELECT name_key, list_sort(list(DISTINCT place_id)) AS place_ids
    FROM cities
    GROUP BY name_key
)
SELECT g.municipality_id, g.nome, CAST(len(f.place_ids) AS BIGINT) AS n_place_ids, f.place_ids
FROM read_gazetteer g JOIN fanout f ON f.name_key = g.name_key
WHERE len(f.place_ids) > 1
