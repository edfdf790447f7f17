-- uses: extract_endpoints
-- Eligible endpoints per tag.
SELECT tag, CAST(count(*) AS BIGINT) AS n_endpoints
FROM extract_endpoints
GROUP BY tag
ORDER BY tag
