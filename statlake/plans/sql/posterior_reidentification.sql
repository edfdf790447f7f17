-- Classes on all seven quasi-identifiers (null is a value) over records, per dataset.
WITH classes AS (
    SELECT dataset, count(*) AS c
    FROM vaccinations
    GROUP BY dataset, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
             ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente
)
SELECT dataset, CAST(count(*) AS BIGINT) AS n_classes, CAST(count(*) AS DOUBLE) / sum(c) AS posterior_reid
FROM classes
GROUP BY dataset
