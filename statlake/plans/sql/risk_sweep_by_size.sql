-- uses: risk_sweep
-- The sweep rows for subsets of one or two quasi-identifiers.
SELECT dataset, qids, n_qids, posterior_reid, posterior_ai_co_vacina, posterior_ai_co_condicao_maternal
FROM risk_sweep
WHERE n_qids IN (1, 2)
