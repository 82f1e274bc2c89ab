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
calendar AS (
    SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter
    FROM range(DATE '2018-01-01', (SELECT MAX(data_pregao) FROM quote_stage) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT k.year, k.quarter, c.nome_empresa,
       CAST(SUM(CAST(f.volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume, COUNT(*) AS quote_rows
FROM fact f JOIN calendar k ON f.data_pregao = k.date JOIN companies c ON f.cod_negociacao = c.cod_negociacao
GROUP BY 1, 2, 3
