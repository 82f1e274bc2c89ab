WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
)
SELECT f.cod_negociacao, CAST(year(f.data_pregao) AS INTEGER) AS year,
       CAST(SUM(CAST(f.volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume,
       CAST(SUM(CAST(s.quantidade_papeis_negociados AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_quantity,
       CASE WHEN SUM(s.quantidade_papeis_negociados) = 0 THEN NULL
            ELSE CAST(SUM(CAST(f.volume_total_negociado AS DECIMAL(38,0))) AS DOUBLE) / CAST(SUM(CAST(s.quantidade_papeis_negociados AS DECIMAL(38,0))) AS DOUBLE) END AS vwap
FROM fact f JOIN quote_stage s ON s.id_pregao = f.id_pregao
GROUP BY 1, 2
