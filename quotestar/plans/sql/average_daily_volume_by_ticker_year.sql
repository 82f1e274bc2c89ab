WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
)
SELECT cod_negociacao, CAST(year(data_pregao) AS INTEGER) AS year,
       COUNT(DISTINCT data_pregao) AS sessions,
       CAST(SUM(CAST(volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume,
       CAST(SUM(CAST(volume_total_negociado AS DECIMAL(38,0))) AS DOUBLE) / COUNT(DISTINCT data_pregao) AS avg_daily_volume
FROM fact WHERE data_pregao IS NOT NULL
GROUP BY 1, 2
