-- uses: risk_sweep
-- Per dataset, the ten subsets with the highest re-identification risk, smaller and then alphabetical first on ties.
SELECT dataset, rank, qids, n_qids, posterior_reid
FROM (
    SELECT dataset, qids, n_qids, posterior_reid,
           CAST(row_number() OVER (PARTITION BY dataset ORDER BY posterior_reid DESC, n_qids, qids) AS BIGINT) AS rank
    FROM risk_sweep
)
WHERE rank <= 10
