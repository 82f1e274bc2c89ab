WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
companies AS (
    SELECT cod_negociacao, nome_empresa FROM (
        SELECT cod_negociacao, nome_empresa,
               row_number() OVER (PARTITION BY cod_negociacao ORDER BY id_pregao) AS rn
        FROM quote_stage WHERE cod_negociacao IS NOT NULL
    ) WHERE rn = 1
),
company_year AS (
    SELECT CAST(year(f.data_pregao) AS INTEGER) AS year, c.nome_empresa,
           CAST(SUM(CAST(f.volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume
    FROM fact f JOIN companies c ON f.cod_negociacao = c.cod_negociacao
    GROUP BY 1, 2
)
SELECT year, nome_empresa, total_volume,
       CASE WHEN SUM(total_volume) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(total_volume AS DOUBLE) / CAST(SUM(total_volume) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM company_year
