-- Share of the most common value (null included) of each sensitive attribute, per dataset.
WITH long AS (
    SELECT dataset, 'co_vacina' AS attribute, co_vacina AS value FROM vaccinations
    UNION ALL
    SELECT dataset, 'co_condicao_maternal' AS attribute, co_condicao_maternal AS value FROM vaccinations
), counts AS (
    SELECT dataset, attribute, value, count(*) AS c FROM long GROUP BY dataset, attribute, value
)
SELECT dataset, attribute, CAST(max(c) AS DOUBLE) / sum(c) AS prior_ai
FROM counts
GROUP BY dataset, attribute
