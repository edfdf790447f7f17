-- uses: risk_sweep
-- Worst and mean risk per dataset and number of known quasi-identifiers.
SELECT dataset, n_qids, CAST(count(*) AS BIGINT) AS n_subsets, max(posterior_reid) AS max_reid,
       avg(posterior_reid) AS mean_reid, max(posterior_ai_co_vacina) AS max_ai_co_vacina
FROM risk_sweep
GROUP BY dataset, n_qids
