-- Municipalities with text keys, their state and their accent-free match key.
SELECT CAST(id AS VARCHAR) AS municipality_id, nome, parent.id AS state_id, parent.sigla AS state_sigla,
       parent.nome AS state_nome, regexp_replace(lower(strip_accents(nome)), '[^a-z0-9]', '', 'g') AS name_key
FROM localities
WHERE collection = 'municipios'
