-- uses: split_by_level, enrich_series, assign_variable_ids
-- One manifest variable entry per variable ID of the kept series; the greatest code wins a shared ID.
WITH kept AS (
    SELECT DISTINCT code FROM split_by_level WHERE supported
), first_ids AS (
    SELECT code, variable FROM assign_variable_ids
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_pos) = 1
)
SELECT v.variable, k.code, e.name, e.description, e.theme AS "group"
FROM kept k
JOIN enrich_series e ON e.code = k.code
JOIN first_ids v ON v.code = k.code
QUALIFY row_number() OVER (PARTITION BY v.variable ORDER BY k.code DESC) = 1
