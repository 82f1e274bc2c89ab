WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
ordered AS (
    SELECT *, CAST(date_trunc('month', data_pregao) AS DATE) AS month_start,
           row_number() OVER (PARTITION BY cod_negociacao, date_trunc('month', data_pregao) ORDER BY data_pregao ASC, id_pregao ASC) AS first_rn,
           row_number() OVER (PARTITION BY cod_negociacao, date_trunc('month', data_pregao) ORDER BY data_pregao DESC, id_pregao ASC) AS last_rn
    FROM fact
)
SELECT cod_negociacao, month_start,
       MAX(CASE WHEN first_rn = 1 THEN preco_abertura END) AS open_price,
       MAX(preco_maximo) AS high_price, MIN(preco_minimo) AS low_price,
       MAX(CASE WHEN last_rn = 1 THEN preco_ultimo_negocio END) AS close_price,
       CAST(SUM(CAST(volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume,
       COUNT(DISTINCT data_pregao) AS sessions
FROM ordered GROUP BY cod_negociacao, month_start
