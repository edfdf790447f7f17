-- The dataset, quasi-identifier and sensitive columns, unchanged.
SELECT dataset, tp_sexo_paciente, co_raca_cor_paciente, co_municipio_paciente, co_pais_paciente,
       ds_nacionalidade_paciente, co_cnes_estabelecimento, nu_idade_paciente, co_vacina, co_condicao_maternal
FROM vaccinations
