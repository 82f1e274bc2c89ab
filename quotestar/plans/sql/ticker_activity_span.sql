SELECT cod_negociacao, MIN(data_pregao) AS first_date, MAX(data_pregao) AS last_date,
       COUNT(DISTINCT data_pregao) AS sessions, COUNT(*) AS quote_rows,
       CAST(SUM(CAST(numero_negocios AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_trades
FROM quote_stage WHERE cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL
GROUP BY cod_negociacao
