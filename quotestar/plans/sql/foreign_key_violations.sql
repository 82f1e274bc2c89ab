SELECT id_pregao, 'cod_bdi' AS key_name, CAST(NULL AS VARCHAR) AS key_value FROM quote_stage WHERE cod_bdi IS NULL
UNION ALL SELECT id_pregao, 'tipo_mercado', NULL FROM quote_stage WHERE tipo_mercado IS NULL
UNION ALL SELECT id_pregao, 'cod_negociacao', NULL FROM quote_stage WHERE cod_negociacao IS NULL
UNION ALL SELECT id_pregao, 'especificacao_papel', NULL FROM quote_stage WHERE especificacao_papel IS NULL
UNION ALL SELECT id_pregao, 'data_pregao', strftime(data_pregao, '%Y-%m-%d') FROM quote_stage
  WHERE data_pregao IS NULL OR data_pregao < DATE '2018-01-01' OR data_pregao > current_date
