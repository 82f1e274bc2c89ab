WITH ids AS (
    SELECT CAST(id_pregao AS VARCHAR) AS key_value, COUNT(*) AS occurrences FROM quote_stage
    GROUP BY id_pregao HAVING id_pregao IS NULL OR COUNT(*) > 1
)
SELECT 'stage' AS table_name, key_value, occurrences FROM ids
UNION ALL SELECT 'fato_pregao', key_value, occurrences FROM ids
UNION ALL SELECT 'dim_empresas', NULL, COUNT(*) FROM quote_stage WHERE cod_negociacao IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'dim_papeis', NULL, COUNT(*) FROM quote_stage WHERE especificacao_papel IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'dim_tipo_mercado', NULL, COUNT(*) FROM quote_stage WHERE tipo_mercado IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'dim_cod_bdi', NULL, COUNT(*) FROM quote_stage WHERE cod_bdi IS NULL HAVING COUNT(*) > 0
