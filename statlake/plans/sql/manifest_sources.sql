-- uses: split_by_level
-- Publisher sources of the catalog rows of kept series; the last catalog line of a source gives its URL.
WITH kept AS (
    SELECT DISTINCT code FROM split_by_level WHERE supported
)
SELECT c.source, c.source_url AS url
FROM series_catalog c JOIN kept k ON k.code = c.code
QUALIFY row_number() OVER (PARTITION BY c.source ORDER BY c.row_pos DESC) = 1
