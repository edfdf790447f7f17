-- Sum over classes of the most common sensitive value's count, over records, per dataset and attribute.
WITH long AS (
    SELECT dataset, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
           ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente,
           'co_vacina' AS attribute, co_vacina AS value
    FROM vaccinations
    UNION ALL
    SELECT dataset, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
           ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente,
           'co_condicao_maternal' AS attribute, co_condicao_maternal AS value
    FROM vaccinations
), cells AS (
    SELECT dataset, attribute, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
           ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente, value, count(*) AS c
    FROM long
    GROUP BY ALL
), classes AS (
    SELECT dataset, attribute, max(c) AS top, sum(c) AS size
    FROM cells
    GROUP BY dataset, attribute, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
             ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente
)
SELECT dataset, attribute, CAST(sum(top) AS DOUBLE) / sum(size) AS posterior_ai
FROM classes
GROUP BY dataset, attribute
