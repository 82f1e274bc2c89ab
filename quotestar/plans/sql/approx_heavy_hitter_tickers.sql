SELECT cod_negociacao, COUNT(*) AS quote_rows FROM quote_stage
WHERE cod_negociacao IS NOT NULL GROUP BY cod_negociacao
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM quote_stage)
