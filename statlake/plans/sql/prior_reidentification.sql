-- Records per dataset and one over that count.
SELECT dataset, CAST(count(*) AS BIGINT) AS n, 1.0 / count(*) AS prior_reid
FROM vaccinations
GROUP BY dataset
