SELECT cod_negociacao, nome_empresa, MIN(data_pregao) AS first_date, MAX(data_pregao) AS last_date,
       COUNT(*) AS quote_rows,
       COUNT(nome_empresa) OVER (PARTITION BY cod_negociacao) AS names
FROM quote_stage WHERE cod_negociacao IS NOT NULL
GROUP BY cod_negociacao, nome_empresa
