-- Posterior risks for every non-empty subset of the seven quasi-identifiers, per dataset.
-- One CUBE per measure: within a grouping set the columns left out are constant NULL, so
-- regrouping on all seven columns plus the subset name keeps exactly that subset's classes.
WITH reid_classes AS (
    SELECT dataset,
           concat_ws(',',
               CASE WHEN grouping(tp_sexo_paciente) = 0 THEN 'tp_sexo_paciente' END,
               CASE WHEN grouping(co_raca_cor_paciente) = 0 THEN 'co_raca_cor_paciente' END,
               CASE WHEN grouping(co_municipio_paciente) = 0 THEN 'co_municipio_paciente' END,
               CASE WHEN grouping(co_pais_paciente) = 0 THEN 'co_pais_paciente' END,
               CASE WHEN grouping(ds_nacionalidade_paciente) = 0 THEN 'ds_nacionalidade_paciente' END,
               CASE WHEN grouping(co_cnes_estabelecimento) = 0 THEN 'co_cnes_estabelecimento' END,
               CASE WHEN grouping(nu_idade_paciente) = 0 THEN 'nu_idade_paciente' END) AS qids,
           count(*) AS c
    FROM vaccinations
    GROUP BY dataset, CUBE (tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
                            ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente)
), reid AS (
    SELECT dataset, qids, CAST(count(*) AS DOUBLE) / sum(c) AS posterior_reid
    FROM reid_classes
    WHERE qids <> ''
    GROUP BY dataset, qids
), long AS (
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
    SELECT dataset, attribute, value,
           tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
           ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente,
           concat_ws(',',
               CASE WHEN grouping(tp_sexo_paciente) = 0 THEN 'tp_sexo_paciente' END,
               CASE WHEN grouping(co_raca_cor_paciente) = 0 THEN 'co_raca_cor_paciente' END,
               CASE WHEN grouping(co_municipio_paciente) = 0 THEN 'co_municipio_paciente' END,
               CASE WHEN grouping(co_pais_paciente) = 0 THEN 'co_pais_paciente' END,
               CASE WHEN grouping(ds_nacionalidade_paciente) = 0 THEN 'ds_nacionalidade_paciente' END,
               CASE WHEN grouping(co_cnes_estabelecimento) = 0 THEN 'co_cnes_estabelecimento' END,
               CASE WHEN grouping(nu_idade_paciente) = 0 THEN 'nu_idade_paciente' END) AS qids,
           count(*) AS c
    FROM long
    GROUP BY dataset, attribute, value,
             CUBE (tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
                   ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente)
), class_tops AS (
    SELECT dataset, attribute, qids, max(c) AS top, sum(c) AS size
    FROM cells
    WHERE qids <> ''
    GROUP BY dataset, attribute, qids, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente,
             co_pais_paciente, ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente
), inference AS (
    SELECT dataset, qids,
           sum(CASE WHEN attribute = 'co_vacina' THEN top END) / sum(CASE WHEN attribute = 'co_vacina' THEN size END)
               AS posterior_ai_co_vacina,
           sum(CASE WHEN attribute = 'co_condicao_maternal' THEN top END)
               / sum(CASE WHEN attribute = 'co_condicao_maternal' THEN size END) AS posterior_ai_co_condicao_maternal
    FROM class_tops
    GROUP BY dataset, qids
)
SELECT r.dataset, r.qids,
       CAST(length(r.qids) - length(replace(r.qids, ',', '')) + 1 AS BIGINT) AS n_qids,
       r.posterior_reid,
       CAST(i.posterior_ai_co_vacina AS DOUBLE) AS posterior_ai_co_vacina,
       CAST(i.posterior_ai_co_condicao_maternal AS DOUBLE) AS posterior_ai_co_condicao_maternal
FROM reid r JOIN inference i ON r.dataset IS NOT DISTINCT FROM i.dataset AND r.qids = i.qids
