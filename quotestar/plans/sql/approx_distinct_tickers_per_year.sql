SELECT CAST(year(data_pregao) AS INTEGER) AS year, COUNT(DISTINCT cod_negociacao) AS tickers
FROM quote_stage WHERE data_pregao IS NOT NULL GROUP BY 1
