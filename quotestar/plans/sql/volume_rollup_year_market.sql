WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
)
SELECT CASE GROUPING(year(data_pregao), tipo_mercado) WHEN 0 THEN 'year_market' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       CAST(year(data_pregao) AS INTEGER) AS year, tipo_mercado, COUNT(*) AS quote_rows,
       CAST(SUM(CAST(volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume
FROM fact GROUP BY ROLLUP (year(data_pregao), tipo_mercado)
