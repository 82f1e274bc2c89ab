WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
)
SELECT data_pregao, COUNT(*) AS total_negociacoes FROM fact GROUP BY data_pregao
