-- Accent-folded form and match key of every distinct municipal or city name.
WITH names AS (
    SELECT nome AS name FROM localities WHERE collection = 'municipios'
    UNION
    SELECT local_key AS name FROM place_ids WHERE kind = 'city'
)
SELECT name, strip_accents(name) AS folded,
       regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g') AS match_key
FROM names
WHERE name IS NOT NULL
